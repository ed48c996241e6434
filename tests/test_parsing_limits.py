"""Messages and lines at the edge of what counts as well formed. All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from pulsekpi.functions.timecode import is_time_code
from pulsekpi.operators import lookup, records
from pulsekpi.sources.dictionary import province_dictionary


@pytest.mark.parametrize(
    "value, is_object",
    [
        ('{"serviceName":"x"}', True),
        (' {"serviceName":"x"}\n', True),
        ("{}", True),
        ('{"serviceName":"x"} junk', False),
        ('{"serviceName":"x"}{"serviceName":"y"}', False),
        ('{"serviceName":"x"},{"serviceName":"y"}', False),
        ('[{"serviceName":"x"}]', False),
        ('{"serviceName":"x"', False),
        ('{"serviceName":"x"}] {}', False),
        ('{"serviceName":"x"}], [{}', False),
        ('{"serviceName":"x"},{}', False),
        ('{"serviceName":"x"},', False),
        ("null", False),
        ("", False),
        (None, False),
    ],
)
def test_exactly_one_object(spark, value, is_object):
    row = records.parse_json_log(spark.createDataFrame([(value,)], "value string")).first()
    assert row.is_object is is_object
    assert row.service_name == ("x" if is_object and value.strip() != "{}" else None)


@pytest.mark.parametrize("field, column", [("provinceCode", "province_code"), ("bussinessRst", "result_code"), ("chargefee", "charge_fee")])
def test_numbers_keep_their_text(spark, field, column):
    row = records.parse_json_log(spark.createDataFrame([(f'{{"{field}": 12345678.50}}',)], "value string")).first()
    assert row[column] == "12345678.50"


def test_time_code_with_line_feed_is_invalid(spark):
    codes = spark.createDataFrame([("20260310120000000",), ("20260310120000000\n",)], "code string")
    assert [r[0] for r in codes.select(is_time_code(F.col("code"))).collect()] == [True, False]


def test_nameless_dictionary_line_fails_every_use(spark):
    lines = spark.createDataFrame([(1, "17\tNorth"), (2, "18")], "line_no int, line string")
    facts = spark.createDataFrame([("17", 1, "20260310")], "province_code string, success_cnt int, day string")
    with pytest.raises(Exception, match="has no name"):
        lookup.unmapped_provinces(facts, province_dictionary(lines)).collect()
