"""Reports on the audit logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from canvass.functions.names import is_collated
from canvass.plans.joins import match
from canvass.plans.ordered import get_max_row_per_key


def summarize_changes_by_county(
    precinct_audit: DataFrame, fact_audit: DataFrame, precincts: DataFrame
) -> DataFrame:
    """Count entries and distinct precincts in both audit logs by county, table and operation.

    Precinct entries carry their own county. Fact entries look it up in the precinct table.
    """
    precinct_counts = precinct_audit.groupBy("precinct", "op", "locality").count()
    counties = precincts.select("precinct", "locality")
    if is_collated(counties, "precinct"):
        counties = get_max_row_per_key(counties, ["precinct"], ["locality"])
    fact_counts = match(
        fact_audit.groupBy("precinct", "op").count(), counties, "precinct"
    )
    return (
        precinct_counts.withColumn("target", lit("precinct"))
        .unionByName(fact_counts.withColumn("target", lit("fact")))
        .groupBy("locality", "target", "op")
        .agg(F.sum("count").alias("entries"), count("precinct").alias("precincts"))
    )
