"""Gold layer: a denormalised table of flights enriched with airline and airport names."""

import logging

from pyspark.sql import Observation

from aerolake.functions.sql import alias_exprs
from aerolake.operators.enrich import denormalise
from aerolake.quality.enforcement import require_columns, require_rows
from aerolake.schemas import SOURCE_TABLES
from aerolake.sources.lake import Lake

log = logging.getLogger(__name__)

GOLD_TABLE = "vuelos_analitica"
NAME_COLUMNS = ("airline_name", "origin_airport_name", "destination_airport_name")


def build(lake: Lake) -> int:
    """Rebuild and verify the Gold table from the three Bronze tables; return its row count.

    An existing Gold table is only overwritten after the Bronze tables pass validation.
    """
    bronze_dfs = {}
    for source in SOURCE_TABLES:
        table = lake.bronze(source.name)
        bronze_dfs[source.name] = table.read()
        require_columns(bronze_dfs[source.name], source.required, table.name)
    require_rows(bronze_dfs["flights"], lake.bronze("flights").name)
    observation = Observation()
    gold_df = denormalise(**bronze_dfs).observe(
        observation, *alias_exprs(rows="count(*)")
    )
    lake.gold(GOLD_TABLE).overwrite(gold_df, batches=lake.bronze("flights").batches())
    return verify(lake, observation.get["rows"])


def verify(lake: Lake, rows_written: int | None = None) -> int:
    """Return the Gold table's row count; raise if it is empty or is missing a name column.

    Pass ``rows_written`` right after writing the table to avoid counting the rows again.
    """
    table = lake.gold(GOLD_TABLE)
    gold_df = table.read()
    require_columns(gold_df, NAME_COLUMNS, table.name)
    require_rows(gold_df, table.name)
    row_count = gold_df.count() if rows_written is None else rows_written
    log.info("%s: %d rows", table.name, row_count)
    return row_count
