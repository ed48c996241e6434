"""Settings shared by every job, with the defaults of the top-up monitoring deployment."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class KpiSettings:
    """What a deployment may change without touching code.

    ``service_name`` is matched ignoring letter case; ``success_code`` is matched exactly.
    ``minute_ttl_s`` is how long a per-minute counter lives after its last write.
    ``max_records_per_second_per_partition`` is the intake cap of the streaming job.
    """

    topic: str = "topup_log"
    group_id: str = "kpi_main"
    service_name: str = "reChargeNotifyReq"
    success_code: str = "0000"
    minute_ttl_s: int = 86_400
    max_records_per_second_per_partition: int = 5_000
    trigger_seconds: int = 1
    # Largest dictionary or ledger that is shipped to every task instead of being shuffled.


DEFAULTS = KpiSettings()
