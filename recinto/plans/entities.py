"""Entity resolution: records of the same real venue across feeds and kinds.

Two records link when they share a lower-cased trimmed e-mail, a joined
phone number, or both the comparable name and the locality code text.
Records with the same keys, and then all records sharing a place key, are
merged by aggregations; the remaining groups link through e-mails and
phones, and :func:`recinto.operators.components.connected_components`
labels each component with its smallest record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.functions.text import comparable_text, null_if_missing
from recinto.operators.components import connected_components
from recinto.operators.conform import SPECS, canonical_text, source_column
from recinto.operators.joins import join_null_safe
from recinto.operators.sequence import with_global_position
from recinto.session import stage
from recinto.sources.tables import KINDS, read_records

SIGNATURE = ["mail_key", "phone_key", "place_name", "place_cod"]


def link_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(kind, file_id, src_row, rid, mail_key, phone_key, place_name, place_cod) per record."""
    parts = []
    for kind in KINDS:
        spec = SPECS[kind]
        recs = read_records(spark, tables_dir, kind)
        name_key = comparable_text(null_if_missing("nombre"))
        cod_text = F.trim(null_if_missing(source_column(spec, "cod_localidad")))
        both = name_key.isNotNull() & cod_text.isNotNull()
        parts.append(
            recs.select(
                F.lit(kind).alias("kind"),
                "file_id",
                "src_row",
                F.lower(F.trim(canonical_text(spec, "mail"))).alias("mail_key"),
                canonical_text(spec, "telefono").alias("phone_key"),
                F.when(both, name_key).alias("place_name"),
                F.when(both, cod_text).alias("place_cod"),
            )
        )
    keys = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return keys.withColumn("rid", F.struct("kind", "file_id", "src_row"))


def resolve_entities(keys: DataFrame) -> DataFrame:
    """Records with link keys -> (kind, file_id, src_row, entity_id).

    Records with the same three keys form one signature. Signatures sharing
    a place key (name and locality code) are one group by definition, so they
    are merged by a single aggregation; the component search then only
    follows e-mail and phone links between groups. Groups and keys are
    numbered densely through a distributed sort, so the search works on
    BIGINT ids; group ids follow record order, so a component's smallest id
    is its smallest record.
    """
    keys = stage(keys, "entity-keys")
    linked = keys.where(F.col("mail_key").isNotNull() | F.col("phone_key").isNotNull() | F.col("place_name").isNotNull())
    sigs = linked.groupBy(*SIGNATURE).agg(F.min("rid").alias("sig"))
    place_groups = sigs.where(F.col("place_name").isNotNull()).groupBy("place_name", "place_cod").agg(F.min("sig").alias("group"))
    grouped = stage(
        sigs.join(place_groups, ["place_name", "place_cod"], "left").withColumn("group", F.coalesce("group", "sig")), "entity-groups"
    )
    groups = stage(with_global_position(grouped.select("group").distinct(), [F.col("group")], "gid"), "entity-group-ids")
    with_gid = grouped.join(groups, "group")
    edges = (
        with_gid.where(F.col("mail_key").isNotNull()).select("gid", F.struct(F.lit("mail").alias("t"), F.col("mail_key").alias("a")).alias("key"))
        .unionByName(with_gid.where(F.col("phone_key").isNotNull()).select("gid", F.struct(F.lit("phone").alias("t"), F.col("phone_key").alias("a")).alias("key")))
    )
    key_ids = stage(with_global_position(edges.select("key").distinct(), [F.col("key")], "kid"), "entity-key-ids")
    labels = connected_components(edges.join(key_ids, "key").select("gid", "kid"), node="gid", key="kid")
    entity_of = groups.select(F.col("gid").alias("label"), F.col("group").alias("entity"))
    sig_labels = (
        with_gid.join(labels.withColumnRenamed("node", "gid"), "gid", "left")
        .withColumn("label", F.coalesce("label", "gid"))
        .join(entity_of, "label")
        .select(*SIGNATURE, "entity")
    )
    with_label = join_null_safe(keys, sig_labels, SIGNATURE, "left")
    entity = F.coalesce(F.col("entity"), F.col("rid"))
    return with_label.select(
        "kind",
        "file_id",
        "src_row",
        F.concat_ws(":", entity["kind"], entity["file_id"].cast("string"), entity["src_row"].cast("string")).alias("entity_id"),
    )


def venue_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the three kinds with the id of the real venue it belongs to."""
    return resolve_entities(link_keys(spark, tables_dir))
