"""Indicator jobs: venue counts per category and per category and province.

The venue rows are conformed once and counted at the fine grain
(categoria, provincia); the category totals are summed from that small
result. Labels are made after counting, so two keys that render to the
same label stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recinto.functions.text import key_label, null_if_missing
from recinto.operators.aggregate import align_on_key, count_by_keys, label_grains, multi_grain_count, order_by_grain
from recinto.operators.conform import venue_rows
from recinto.plans.sql_parts import VENUE_ROWS_SQL, nt
from recinto.sources.tables import read_all_records, read_records


def _venue_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return venue_rows(read_all_records(spark, tables_dir)).select("categoria", "provincia")


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue rows per exact category text."""
    return count_by_keys(_venue_keys(spark, tables_dir), ["categoria"])


COUNT_BY_KEY_SQL = f"""SELECT categoria, count(*) AS n FROM ({VENUE_ROWS_SQL}) v
WHERE categoria IS NOT NULL GROUP BY categoria"""


def count_by_category_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue rows per exact (category, province) pair, both present."""
    return count_by_keys(_venue_keys(spark, tables_dir), ["categoria", "provincia"])


COUNT_BY_KEYS_SQL = f"""SELECT categoria, provincia, count(*) AS n FROM ({VENUE_ROWS_SQL}) v
WHERE categoria IS NOT NULL AND provincia IS NOT NULL GROUP BY categoria, provincia"""


def multi_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category totals (is_total) and category-province counts in one result, no grand total."""
    return multi_grain_count(_venue_keys(spark, tables_dir), "categoria", "provincia")


MULTI_GRAIN_COUNT_SQL = f"""SELECT categoria, CAST(NULL AS VARCHAR) AS provincia, true AS is_total, count(*) AS n
FROM ({VENUE_ROWS_SQL}) v WHERE categoria IS NOT NULL GROUP BY categoria
UNION ALL
SELECT categoria, provincia, false, count(*) FROM ({VENUE_ROWS_SQL}) v
WHERE categoria IS NOT NULL AND provincia IS NOT NULL GROUP BY categoria, provincia"""


def stacked_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category counts followed by per-category-province counts, matched by column name."""
    # The grouping-sets result already stacks both grains (totals carry a NULL
    # province), so one scan and one aggregate give the stacked table.
    grains = multi_grain_count(_venue_keys(spark, tables_dir), "categoria", "provincia")
    return grains.select("categoria", "provincia", "n")


STACK_RESULTS_SQL = f"""SELECT categoria, CAST(NULL AS VARCHAR) AS provincia, count(*) AS n
FROM ({VENUE_ROWS_SQL}) v WHERE categoria IS NOT NULL GROUP BY categoria
UNION ALL
SELECT categoria, provincia, count(*) FROM ({VENUE_ROWS_SQL}) v
WHERE categoria IS NOT NULL AND provincia IS NOT NULL GROUP BY categoria, provincia"""


def key_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each multi-grain row with its label: categoria, or 'categoria, provincia'."""
    grains = multi_grain_count(_venue_keys(spark, tables_dir), "categoria", "provincia")
    return grains.select("categoria", "provincia", key_label("categoria", "provincia").alias("label"), "n")


KEY_LABEL_SQL = f"""SELECT categoria, provincia, CASE WHEN provincia IS NULL THEN categoria
  ELSE categoria || ', ' || provincia END AS label, n FROM ({MULTI_GRAIN_COUNT_SQL}) g"""


def indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled venue counts per category and per category and province."""
    grains = multi_grain_count(_venue_keys(spark, tables_dir), "categoria", "provincia")
    return label_grains(grains, "categoria", "provincia")


INDICATORS_SQL = f"""SELECT translate(label, chr(39) || '()', '') AS descripcion, n AS cant_registros
FROM ({KEY_LABEL_SQL}) l"""


def ordered_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator rows with their published position: totals first, then details, by raw key."""
    grains = multi_grain_count(_venue_keys(spark, tables_dir), "categoria", "provincia")
    return order_by_grain(grains, "categoria", "provincia")


ORDER_BY_GRAIN_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY is_total DESC, categoria, provincia NULLS FIRST) AS BIGINT) AS position,
  translate(CASE WHEN provincia IS NULL THEN categoria ELSE categoria || ', ' || provincia END, chr(39) || '()', '') AS descripcion,
  n AS cant_registros FROM ({MULTI_GRAIN_COUNT_SQL}) g"""


def province_counts_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Museum, cinema and library record counts lined up by exact province text."""
    parts = {}
    for kind, name in (("museos", "n_museos"), ("cines", "n_cines"), ("bibliotecas", "n_bibliotecas")):
        cleaned = read_records(spark, tables_dir, kind).select(null_if_missing("provincia").alias("provincia"))
        parts[name] = count_by_keys(cleaned, ["provincia"], name)
    return align_on_key(parts, "provincia")


ALIGN_ON_KEY_SQL = f"""WITH m AS (SELECT p AS provincia, count(*) AS n FROM (SELECT {nt('provincia')} AS p FROM museos_rows) x WHERE p IS NOT NULL GROUP BY p),
c AS (SELECT p AS provincia, count(*) AS n FROM (SELECT {nt('provincia')} AS p FROM cines_rows) x WHERE p IS NOT NULL GROUP BY p),
b AS (SELECT p AS provincia, count(*) AS n FROM (SELECT {nt('provincia')} AS p FROM bibliotecas_rows) x WHERE p IS NOT NULL GROUP BY p),
k AS (SELECT provincia FROM m UNION SELECT provincia FROM c UNION SELECT provincia FROM b)
SELECT k.provincia, m.n AS n_museos, c.n AS n_cines, b.n AS n_bibliotecas
FROM k LEFT JOIN m ON k.provincia = m.provincia LEFT JOIN c ON k.provincia = c.provincia
LEFT JOIN b ON k.provincia = b.provincia"""
