"""Running mixed requests in call order, each seeing the effects of those before it.

Whether a rename succeeds depends on the whole history of both names, so such requests have to be
decided one after another. Only requests on keys that are linked by a rename or a re-keyed fact
can affect each other, though, and those groups are decided in parallel on keys and counts alone.
The tables and logs then follow from the decisions by joins.

Under a collation, a request concerns every stored spelling of its name. An update that changes only
the spelling is no rename, so facts do not block it, and it leaves one row however many it found.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from canvass.changes import facts as fact_changes
from canvass.changes import versions
from canvass.changes.batch import (
    APPLIED,
    DELETE,
    INSERT,
    NOOP,
    REJECTED,
    ChangeResult,
    filter_applied,
    finalize_outcomes,
    is_op,
)
from canvass.changes.ledgers import settle_changes
from canvass.election import CALENDAR, Calendar
from canvass.functions.names import (
    with_binary_collation,
    with_collation,
    get_collation,
    is_collated,
    binary_collated_column,
)
from canvass.functions.nulls import all_not_null
from canvass.functions.rules import fact_rejection_reason, precinct_rejection_reason
from canvass.functions.times import epoch_micros
from canvass.plans import TASK_ROWS
from canvass.plans.graphs import connected_components
from canvass.plans.joins import with_match_flag, semi_join, match
from canvass.plans.sequential import replay_in_order
from canvass.plans.spellings import canonicalize_spellings
from canvass.plans.staging import stage
from canvass.sources.schemas import OPS, READING_KEY, SCHEMAS

PRECINCT, FACT = "precinct", "fact"

# A group of fact requests alone is decided by one expression, if it has no more rows than this.
_MAX_FOLD_ROWS = 200

# The time, in microseconds, of the one reading that stands in for those a part leaves alone.
_SENTINEL_TS = -(2**63)


class Replay(NamedTuple):
    """The stored tables and the requests to run on them."""

    precincts: DataFrame
    facts: DataFrame
    precinct_requests: DataFrame
    fact_requests: DataFrame

    @classmethod
    def on_precincts(
        cls, precincts: DataFrame, facts: DataFrame, requests: DataFrame
    ) -> "Replay":
        """A replay of precinct requests alone."""
        nothing = facts.sparkSession.createDataFrame(
            [], SCHEMAS["fact_requests"]
        ).limit(0)
        return cls(
            precincts, facts, requests, with_collation(nothing, get_collation(requests))
        )

    def decide(
        self, calendar: Calendar = CALENDAR, task_rows: int = TASK_ROWS
    ) -> DataFrame:
        """The ``status`` of every request, by ``target`` and ``request_id``.

        Of two requests with one id, that on precincts goes first. An applied fact request also
        has the ``copies`` that it affected, and an applied precinct request the ``first_name`` and
        number of ``updates`` of the row that it wrote.
        """
        steps = self._steps(calendar)
        undecided = steps.filter(isnull("status"))
        work = undecided.unionByName(
            self._opening_state(undecided), allowMissingColumns=True
        )
        work = canonicalize_spellings(stage(work), "old_precinct", "precinct")
        grouped = stage(group_linked_keys(work, task_rows))
        facts_only = bool_and(col("on_facts") | isnull("request_id"))
        simple = facts_only & (count("*") <= _MAX_FOLD_ROWS)
        involved = stage(
            grouped.groupBy("group").agg(simple.alias("simple")).filter("NOT simple")
        )
        folded = _fold_fact_groups(match(grouped, involved, "group", "left_anti"))
        decided = replay_in_order(
            match(grouped, involved, "group", "left_semi"),
            partial(group_linked_keys, task_rows=task_rows),
            settle_changes,
            tie_break=["on_facts"],
            run_part=_replay_with_pruned_state,
            task_rows=task_rows,
        )
        return (
            decided.unionByName(with_binary_collation(steps), allowMissingColumns=True)
            .unionByName(folded, allowMissingColumns=True)
            .filter(all_not_null("status"))
            .withColumn("target", when(col("on_facts"), FACT).otherwise(PRECINCT))
            .withColumn("first_name", when(col("status") == APPLIED, col("first_name")))
            .select("target", "request_id", "status", "copies", "first_name", "updates")
        )

    def precincts_after(self, outcomes: DataFrame) -> ChangeResult:
        """The final precinct table, with ``first_name`` and ``updates``, and its log."""
        return versions.precincts_after(
            self.precincts, stage(self._applied(outcomes, PRECINCT))
        )

    def facts_after(self, outcomes: DataFrame) -> ChangeResult:
        """The final fact table, with ``last_request_id``, and its log. Detaching is not logged."""
        changes = stage(self._applied(outcomes, FACT))
        return versions.facts_after(
            self.facts, changes, stage(self.precinct_deletes(outcomes))
        )

    def detached_facts(self, outcomes: DataFrame) -> DataFrame:
        """The final fact table if there were no fact requests."""
        deleted = (
            self.precinct_deletes(outcomes).select("old_precinct").toDF("precinct")
        )
        return fact_changes.detach_from_precincts(self.facts, deleted).drop("detached")

    def precinct_deletes(self, outcomes: DataFrame) -> DataFrame:
        """The precinct deletes that took effect."""
        return self._applied(outcomes, PRECINCT).filter(is_op(DELETE))

    def _applied(self, outcomes: DataFrame, target: str) -> DataFrame:
        requests = self.fact_requests if target == FACT else self.precinct_requests
        decisions = filter_applied(outcomes).filter(col("target") == target)
        return requests.join(decisions, "request_id")

    def _steps(self, calendar: Calendar) -> DataFrame:
        """The keys of all requests. Those that are wrong in any state have their status already."""
        first_name = when(
            is_op(INSERT), binary_collated_column(self.precinct_requests, "precinct")
        )
        on_precincts = self.precinct_requests.withColumns(
            {
                "on_facts": lit(False),
                "refusal": precinct_rejection_reason(),
                "first_name": first_name,
            }
        )
        on_facts = self.fact_requests.withColumns(
            {
                "on_facts": lit(True),
                "refusal": fact_rejection_reason(self.fact_requests, calendar),
            }
        )
        reads, writes = ~is_op(INSERT), ~is_op(DELETE)
        return (
            on_precincts.unionByName(on_facts, allowMissingColumns=True)
            .filter(is_op(*OPS))
            .select(
                "request_id",
                "on_facts",
                "op",
                when(reads, col("old_precinct")).alias("old_precinct"),
                epoch_micros("old_ts").alias("old_ts"),
                when(writes, col("precinct")).alias("precinct"),
                epoch_micros("ts").alias("ts"),
                when(writes & all_not_null("refusal"), REJECTED).alias("status"),
                lit(False).alias("has_parent"),
                "first_name",
            )
        )

    def _opening_state(self, steps: DataFrame) -> DataFrame:
        """For the names that requests mention: which are stored, and how many facts they have.

        Readings that no request aims at only matter as a total, so they are counted together.
        """
        names = steps.select(
            explode(array("old_precinct", "precinct")).alias("precinct")
        )
        stored = semi_join(self.precincts, names, "precinct").select(
            lit(False).alias("on_facts"),
            "precinct",
            binary_collated_column(self.precincts, "precinct").alias("first_name"),
            lit(0).cast("long").alias("updates"),
        )
        if is_collated(stored, "precinct"):
            least = F.min("first_name").alias("first_name")
            stored = stored.groupBy("on_facts", "precinct", "updates").agg(least)
        keys = self.facts.select("precinct", epoch_micros("ts").alias("ts"))
        mentioned = semi_join(keys, names, "precinct")
        readings = (
            with_match_flag(mentioned, steps, fact_changes.TARGET_KEY_MAP, "aimed_at")
            .withColumn("ts", when(col("aimed_at"), col("ts")))
            .groupBy(*READING_KEY)
            .agg(lit(True).alias("on_facts"), count("*").alias("copies"))
        )
        return stored.unionByName(readings, allowMissingColumns=True)


def replay_facts(
    facts: DataFrame,
    precincts: DataFrame,
    requests: DataFrame,
    calendar: Calendar = CALENDAR,
) -> ChangeResult:
    """Run fact requests in call order while the precinct table stays fixed.

    No request can then be refused because of another, so nothing has to be decided in sequence.
    """
    screened = fact_changes.validate_rows(
        requests.filter(is_op(*OPS)), precincts, calendar
    )
    accepted = screened.filter(is_op(DELETE) | isnull("reason")).drop("reason")
    return versions.apply_fact_chains(facts, stage(accepted))


def get_fact_outcomes(
    requests: DataFrame,
    precincts: DataFrame,
    entries: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """The requests of ``replay_facts`` with their outcomes, given its log ``entries``."""
    screened = fact_changes.validate_rows(
        requests.filter(is_op(*OPS)), precincts, calendar
    )
    reason = coalesce(when(~is_op(DELETE), col("reason")), when(~col("_logged"), NOOP))
    flagged = with_match_flag(screened, entries, "request_id", "_logged")
    return finalize_outcomes(flagged.withColumn("reason", reason), requests.columns)


def group_linked_keys(work: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Put two keys in one ``group`` if a request leads from one to the other.

    A name that a precinct request mentions is one key together with all its facts. Any other name
    exists either throughout or not at all, which ``has_parent`` records, so each of its readings
    is a key of its own. Keys are hashed: a collision only merges two groups, which is harmless.
    """
    names = _get_candidate_names(work)

    def key(name: str, ts: str, status: str) -> Column:
        contested = col(status)["contested"]
        return when(contested, xxhash64(name)).when(~contested, xxhash64(name, ts))

    a = key("old_precinct", "old_ts", "old")
    b = key("precinct", "ts", "new")
    described = match(work, names.toDF("old_precinct", "old"), "old_precinct")
    linked = stage(
        match(described, names.toDF("precinct", "new"), "precinct")
        .withColumn("has_parent", col("new.stored") & ~col("new.contested"))
        .withColumns({"a": a, "b": b, "node": coalesce(a, b, xxhash64("request_id"))})
    )
    grouped = match(linked, connected_components(linked, task_rows), "node")
    return grouped.select(*work.columns, coalesce("component", "node").alias("group"))


def _replay_with_pruned_state(
    part: DataFrame, replay: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replay one part of a group on no more state than its own requests name.

    A precinct's other readings can only block its renaming, or be detached all together. So one
    reading stands in for them, and they are put back if it is still there afterwards.
    """
    keys = array(struct(*READING_KEY), expr("(old_precinct AS precinct, old_ts AS ts)"))
    named = part.filter(all_not_null("request_id")).select(inline(keys))
    flagged = stage(with_match_flag(part, named, READING_KEY, "named"))
    is_idle = isnull("request_id") & all_not_null("ts") & ~col("named")
    idle, needed = (flagged.filter(test).drop("named") for test in (is_idle, ~is_idle))
    stand_ins = idle.groupBy("on_facts", "precinct").agg(
        lit(_SENTINEL_TS).alias("ts"), F.sum("copies").alias("copies")
    )
    closed = stage(replay(needed.unionByName(stand_ins, allowMissingColumns=True)))
    stands_in = isnull("request_id") & col("ts").eqNullSafe(_SENTINEL_TS)
    attached = semi_join(idle, closed.filter(stands_in), "precinct", unique=True)
    return closed.filter(~stands_in).unionByName(attached)


def _fold_fact_groups(grouped: DataFrame) -> DataFrame:
    """Decide groups without a precinct request in the JVM.

    Each row is folded into the list of those before it, in which the stored rows and the applied
    requests say how many facts they have ``held`` at their key since.
    """

    def settle(earlier: Column, row: Column) -> Column:
        def aimed_at(other: Column) -> Column:
            return (other["precinct"] == row["old_precinct"]) & (
                other["ts"] == row["old_ts"]
            )

        def emptied(other: Column) -> Column:
            return other.withField(
                "held", when(aimed_at(other), 0).otherwise(other["held"])
            )

        held = F.filter(earlier, aimed_at)["held"]
        found = aggregate(held, lit(0).cast("long"), lambda total, more: total + more)
        copies = when(row["op"] == INSERT, 1).otherwise(found)
        refusal = when(copies == 0, NOOP).when(row["orphan"], REJECTED)
        written = row.withField("held", copies).withField("copies", copies)
        taken = written.withField("status", lit(APPLIED))
        return (
            when(row["request_id"].isNull(), array_append(earlier, row))
            .when(
                refusal.isNotNull(),
                array_append(earlier, row.withField("status", refusal)),
            )
            .otherwise(array_append(transform(earlier, emptied), taken))
        )

    row = struct(
        *(
            "request_id",
            "op",
            "old_precinct",
            "old_ts",
            *READING_KEY,
            "status",
            "copies",
        ),
        coalesce("copies", lit(0)).alias("held"),
        (all_not_null("precinct") & ~col("has_parent").eqNullSafe(True)).alias(
            "orphan"
        ),
    )
    groups = grouped.groupBy("group").agg(sort_array(collect_list(row)).alias("rows"))
    nothing = array().cast(groups.dtypes[1][1])
    settled = groups.select(inline(aggregate("rows", nothing, settle)))
    return settled.select("request_id", "status", "copies", lit(True).alias("on_facts"))


def _get_candidate_names(work: DataFrame) -> DataFrame:
    """The names that have state or might be created. Others link nothing, however popular.

    In a part of a group that was cut, ``has_parent`` may be the only sign that a name is stored.
    """
    is_state = isnull("request_id")
    on_precincts = ~col("on_facts")
    is_own = col("name") == col("precinct")
    status = struct(
        bool_or(is_own & ((is_state & on_precincts) | col("has_parent"))).alias(
            "stored"
        ),
        bool_or(~is_state & on_precincts).alias("contested"),
    )
    return (
        work.filter(is_state | on_precincts | col("has_parent"))
        .withColumn("name", explode(array("old_precinct", "precinct")))
        .groupBy("name")
        .agg(when(bool_or(is_own), status).alias("status"))
        .filter(all_not_null("status"))
    )
