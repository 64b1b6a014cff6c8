"""Entity resolution for names that refer to the same precinct."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, trim

from canvass.functions.names import require_binary_collation, normalized_name_key
from canvass.functions.nulls import all_not_null
from canvass.plans import TASK_ROWS
from canvass.plans.graphs import connected_components
from canvass.plans.joins import match
from canvass.plans.skew import look_up
from canvass.plans.staging import stage


def find_name_variants(feed: DataFrame) -> DataFrame:
    """Find names that differ only in case, accents or spacing, along with their canonical spelling.

    The canonical spelling is the most frequent one; ties go to the name that sorts first.
    """
    name_counts = stage(
        require_binary_collation(feed)
        .filter(all_not_null("precinct"))
        .groupBy("precinct")
        .agg(count("*").alias("row_count"))
        .withColumn("key", normalized_name_key("precinct"))
    )
    groups = name_counts.groupBy("key").agg(
        min_by("precinct", struct(-col("row_count"), "precinct")).alias("usual_name"),
        count("*").alias("spellings"),
    )
    variants = match(name_counts, groups.filter(col("spellings") > 1), "key", "inner")
    return variants.select("precinct", "usual_name", "row_count", "spellings")


def with_canonical_names(feed: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each precinct name listed in ``variants`` with its canonical spelling."""
    joined = look_up(feed, variants.select("precinct", "usual_name"), "precinct")
    return joined.withColumn("precinct", coalesce("usual_name", "precinct")).drop(
        "usual_name"
    )


def resolve_identity_groups(feed: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Group precinct names into connected components linked by shared area labels.

    Each name has an edge only to the minimum name for its label, so a label shared by many names
    produces a star graph instead of an edge for every pair.
    """
    labels = stage(
        require_binary_collation(feed)
        .filter(all_not_null("precinct"))
        .select("precinct", "geo")
        .distinct()
    )
    hubs = (
        labels.filter(trim("geo") != "")
        .groupBy("geo")
        .agg(F.min("precinct").alias("hub"))
    )
    edges = match(labels, hubs, "geo", "inner").select("precinct", "hub").toDF("a", "b")
    members = match(
        labels.select("precinct").distinct(),
        connected_components(edges, task_rows),
        {"precinct": "node"},
    ).withColumn("component", coalesce("component", "precinct"))
    groups = members.groupBy("component").agg(
        F.min("precinct").alias("group_name"), count("*").alias("group_size")
    )
    return match(members, groups, "component").drop("component")
