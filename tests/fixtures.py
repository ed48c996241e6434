"""Small hand-made inputs: messages, a dictionary and a ledger built in the test session."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pulsekpi.sources.dictionary import LINE_SCHEMA
from pulsekpi.sources.ledger import LEDGER_SCHEMA
from pulsekpi.sources.messages import MESSAGE_SCHEMA

# Made-up top-up notifications covering the counting rules: a plain success, letter case and unquoted
# numbers, a failure without notify time, another service, midnight crossing with an unknown province,
# negative latency, a repeated request ID and a second code sharing a name.
GOLDEN_LINES = [
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"100","requestId":"202401011000000000001","receiveNotifyTime":"20240101100001500","provinceCode":"1"}',
    '{"serviceName":"RECHARGENOTIFYREQ","bussinessRst":"0000","chargefee":50.5,"requestId":"202401011000300000002","receiveNotifyTime":"20240101100030250","provinceCode":2,"extra":"x"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"9999","chargefee":"30","requestId":"202401011001000000003","provinceCode":"3"}',
    '{"serviceName":"otherServiceReq"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"20","requestId":"202401012359599000005","receiveNotifyTime":"20240102000000100","provinceCode":"99"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"10","requestId":"202401020000050000006","receiveNotifyTime":"20240102000004000","provinceCode":"1"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"100","requestId":"202401011000000000001","receiveNotifyTime":"20240101100001500","provinceCode":"1"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"5","requestId":"202401011000450000008","receiveNotifyTime":"20240101100045050","provinceCode":"4"}',
]

GOLDEN_DICTIONARY = ["1\tNorth", "2\tSouth", "3\tEast", "4\tNorth"]

GOLDEN_LAYOUT = {
    ("A-20240101", "total"): 6, ("A-20240101", "succ"): 5, ("A-20240101", "money"): 275.5,
    ("A-20240101", "ttime"): 3500, ("A-20240101", "t-10"): 5, ("A-20240101", "s-10"): 4,
    ("A-20240101", "t-23"): 1, ("A-20240101", "s-23"): 1,
    ("A-20240102", "total"): 1, ("A-20240102", "succ"): 1, ("A-20240102", "money"): 10,
    ("A-20240102", "ttime"): -1000, ("A-20240102", "t-00"): 1, ("A-20240102", "s-00"): 1,
    ("B-20240101", "North"): 3, ("B-20240101", "South"): 1, ("B-20240101", "East"): 0, ("B-20240101", "99"): 1,
    ("B-20240102", "North"): 1,
    ("C-202401011000", "succ"): 4, ("C-202401011000", "money"): 255.5,
    ("C-202401011001", "succ"): 0, ("C-202401011001", "money"): 0,
    ("C-202401012359", "succ"): 1, ("C-202401012359", "money"): 20,
    ("C-202401020000", "succ"): 1, ("C-202401020000", "money"): 10,
}

BASE_TIME = datetime(2024, 1, 2, 0, 0, 0)


def messages(spark: SparkSession, values: list, topic: str = "topup_log", partition: int = 0,
             start_offset: int = 0, arrived: list | None = None) -> DataFrame:
    rows = []
    for i, value in enumerate(values):
        at = arrived[i] if arrived else BASE_TIME + timedelta(seconds=i)
        rows.append((topic, partition, start_offset + i, None, value, at))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def dictionary_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], LINE_SCHEMA)


def ledger(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LEDGER_SCHEMA)
