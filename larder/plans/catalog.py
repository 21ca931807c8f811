"""Catalog objects: tables over Parquet files, views, and stored results.

``latest_ingredients`` is offered as a persistent view over the
``ingredient`` table, so every read recomputes it from the current versions.
``refresh_materialized`` stores a result for cheap reads instead: each
refresh writes a new, complete Parquet version and then repoints a view at
it in one catalog operation, so readers see either the old or the new rows
in full, never a mix or an empty table.  Earlier versions stay in place for
readers that are still scanning them.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.functions.durations import ident

LATEST_INGREDIENTS_VIEW_SQL = """
SELECT id_ingredient, ingredient_name, price, timestamp1 AS `timestamp`, deleted
FROM (
  SELECT *, rank() OVER (PARTITION BY ingredient_name ORDER BY timestamp1 DESC NULLS LAST) AS version_rank
  FROM {source}
  WHERE deleted = 0
)
WHERE version_rank = 1
"""


# The same with spellings that differ only in case or outer white space taken as one name.
CASE_FOLDED_VIEW_SQL = r"""
SELECT name_key, id_ingredient, ingredient_name, price, timestamp1 AS `timestamp`, deleted
FROM (
  SELECT *, rank() OVER (PARTITION BY name_key ORDER BY timestamp1 DESC NULLS LAST) AS version_rank
  FROM (SELECT *, lower(regexp_replace(ingredient_name, r'(?U)^\s+|\s+$', '')) AS name_key FROM {source} WHERE deleted = 0)
)
WHERE version_rank = 1
"""


# Marks the tables that register_table made, and may point elsewhere.
OWN_TABLE = "larder.registered"


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Make ``name`` a catalog table over the files at ``path`` (metadata only).

    A table that this function made before is pointed at ``path``; any other
    table of that name is left alone and raises an error.  No data is written or
    removed.
    """
    if spark.catalog.tableExists(name):
        properties = {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {ident(name)}").collect()}
        if OWN_TABLE not in properties:
            raise ValueError(f"the catalog has a table {name} that was made elsewhere")
        spark.sql(f"ALTER TABLE {ident(name)} SET LOCATION '{_quote_path(path)}'")
        spark.sql(f"REFRESH TABLE {ident(name)}")
    else:
        spark.sql(f"CREATE TABLE {ident(name)} USING {fmt} LOCATION '{_quote_path(path)}' TBLPROPERTIES ('{OWN_TABLE}' = 'true')")


def create_latest_ingredients_view(
    spark: SparkSession, source: str = "ingredient", name: str = "latest_ingredients", temporary: bool = False,
    definition: str = LATEST_INGREDIENTS_VIEW_SQL,
) -> DataFrame:
    """Define the view of the newest live versions per ingredient name."""
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    body = definition.format(source=ident(source))
    spark.sql(f"CREATE OR REPLACE {kind} {ident(name)} AS {body}")
    return spark.table(name)


def refresh_materialized(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Store ``df`` as a new version under ``root`` and switch view ``name`` to it."""
    version = posixpath.join(root, f"version-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(version)
    spark.sql(
        f"CREATE OR REPLACE VIEW {ident(name)} AS SELECT * FROM parquet.`{version.replace('`', '``')}`"
    )
    return spark.table(name)
