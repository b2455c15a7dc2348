"""SQL table functions for the uptime calculations."""

from importlib.resources import files

from pyspark.sql import SparkSession

from fleetpulse.functions.time import HOUR, MINUTE, micros
from fleetpulse.operators import uptime


def register_uptime_functions(spark: SparkSession, table_name: str) -> None:
    """Register these session-scoped functions over the measurements table or view `table_name`:

        running_uptime([startdate])
        uptime_in_range(start_time, end_time)
        time_to_next_sample()
        stored_uptime_series(start_ts, end_ts)

    They have the same semantics as the corresponding functions in `uptime`. Spark inlines each call,
    so the arguments are pushed down to the scan as filters.
    """
    sql_template = files(__package__).joinpath("uptime_functions.sql").read_text()
    sql_script = sql_template.format(
        table=".".join(
            "`" + part.replace("`", "``") + "`" for part in table_name.split(".")
        ),
        partitions=int(spark.conf.get("spark.sql.shuffle.partitions")),
        default_start=uptime.DEFAULT_START,
        end_of_time=f"timestamp_micros({2**63 - 1})",
        hour=micros(HOUR),
        minute=micros(MINUTE),
        look_back=micros(uptime.LOOK_BACK),
        first_tick_credit=micros(uptime.FIRST_TICK_CREDIT),
        uncredited_step=micros(uptime.MAX_CREDITED_GAP),
    )
    for statement in sql_script.split(";\n"):
        if statement.strip():
            spark.sql(statement)
