"""Vote jobs over the ``user,colour`` log.

``colour_votes`` rows with equal ``seq`` are one record. A vote is accepted
when its value is not null and a comma remains once trailing commas are
removed (``kelp.functions.vote_fields``). From accepted votes:

- ``vote_count`` counts every vote per colour, with no allow-list;
- ``current_preference_count`` counts users by the colour of their latest
  vote for an allowed colour (green, red, blue), so a new vote moves the user
  out of the old colour's count. A disallowed vote leaves the earlier choice
  standing, and a colour everyone left reports 0.

Plan notes. The users-per-colour count needs no de-duplication shuffle: the
latest vote per user (a grouped ``max`` of ``struct(seq, colour)``) and the set
of named colours are idempotent, so re-read copies cannot change them. Both
aggregates combine map-side, so heavy voters and the three colours cost one
row per task before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.functions.votes import ALLOWED_COLOURS, vote_fields
from kelp.operators.aggregates import count_by_key
from kelp.operators.changelog import apply_tombstones
from kelp.operators.joins import asof_join
from kelp.operators.ordered import previous_value, running_aggregates, sum_of
from kelp.operators.records import drop_reread_records, fail_on_reject, filter_allowed
from kelp.plans.duckdb_text import duck_lower as _duck_lower
from kelp.sources.logs import read_log
from kelp.sources.outputs import fresh_dir, materialize, write_table

VOTES_TABLE = "colour_votes"
CHANGELOG_TABLE = "preference_changelog"


# Jobs of this module runnable as ``job(spark, source_dir)``.
JOBS = (
    "vote_count",
    "current_preference_count",
    "current_preference_count_trimmed",
    "extract_pairs",
    "allowed_votes",
    "rejected_votes",
    "current_preference_updates",
    "fan_out",
    "stage_through",
    "votes_join_preferences",
)


def read_votes(spark: SparkSession, source_dir: str, columns=("seq", "value"), dedupe: bool = True) -> DataFrame:
    votes = read_log(spark, source_dir, VOTES_TABLE)
    return drop_reread_records(votes, columns) if dedupe else votes.select(*columns)


def accepted_votes(votes: DataFrame, trim: bool = False, keep=("seq",)) -> DataFrame:
    """Votes split into ``user`` and ``colour``; rejects and comma-less lines removed."""
    f = vote_fields(F.col("value"), trim=trim)
    return votes.where(f.has_colour).select(*keep, f.user.alias("user"), f.colour.alias("colour"))


def kept_votes(votes: DataFrame, allowed=ALLOWED_COLOURS, trim: bool = False, keep=("seq",)) -> DataFrame:
    """Accepted votes for an allowed colour."""
    return filter_allowed(accepted_votes(votes, trim, keep), "colour", allowed)


def vote_rejects(votes: DataFrame, comma_filter: bool = True, keep=("seq",)) -> DataFrame:
    """Quarantine of votes that cannot be split into user and colour.

    ``null_value`` for a null value; ``no_colour`` when no comma remains once
    trailing commas are removed. With ``comma_filter`` (the users-per-colour
    jobs), lines without any comma are filtered out upstream and not
    reported; without it (the vote tally), they are ``no_colour`` rejects.
    """
    f = vote_fields(F.col("value"))
    no_colour = (~f.has_colour) & (f.has_comma if comma_filter else F.lit(True))
    reason = F.when(f.is_null, F.lit("null_value")).when(no_colour, F.lit("no_colour"))
    return votes.select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())


def users_per_colour(kept: DataFrame, allowed=ALLOWED_COLOURS) -> DataFrame:
    """Users per current colour from kept ``(seq, user, colour)`` votes.

    Every colour named by a kept vote gets a row, 0 when no user is left on
    it. Per user, the latest vote and the set of colours named (at most the
    allow-list's size) come from one aggregate; then each user adds 1 to
    their current colour and 0 to every colour they named.
    """
    per_user = kept.groupBy("user").agg(
        F.max(F.struct("seq", "colour")).getField("colour").alias("current"),
        F.collect_set("colour").alias("named"),
    )
    contributions = per_user.select(
        F.explode(
            F.array_union(
                F.array(F.struct(F.col("current").alias("colour"), F.lit(1).alias("n"))),
                F.transform("named", lambda c: F.struct(c.alias("colour"), F.lit(0).alias("n"))),
            )
        ).alias("c")
    )
    return contributions.groupBy(F.col("c.colour").alias("colour")).agg(
        F.sum(F.col("c.n")).cast("bigint").alias("count")
    )


def vote_count(spark: SparkSession, source_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Every accepted vote counted per colour, whoever cast it.

    Columns ``colour, count``. No allow-list and no trimming: ``' red'`` and
    ``'red'`` are different colours; case does not matter. With
    ``on_error="fail"`` the job stops at the first vote without a colour.
    """
    raw = read_votes(spark, source_dir)
    if on_error != "quarantine":
        f = vote_fields(F.col("value"))
        reason = F.when(f.is_null, F.lit("null_value")).when(~f.has_colour, F.lit("no_colour"))
        raw = fail_on_reject(raw.withColumn("reason", reason), on_error).where(F.col("reason").isNull())
    return count_by_key(accepted_votes(raw), key="colour", value=None)


def current_preference_count(spark: SparkSession, source_dir: str, trim: bool = False) -> DataFrame:
    """Users per current allowed colour. Columns ``colour, count``."""
    votes = read_votes(spark, source_dir, dedupe=False)
    return users_per_colour(kept_votes(votes, trim=trim))


def current_preference_count_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per current allowed colour, with user and colour trimmed first."""
    return current_preference_count(spark, source_dir, trim=True)


def extract_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted votes as keyed rows. Columns ``seq, user, colour``."""
    return accepted_votes(read_votes(spark, source_dir))


def allowed_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted votes for an allowed colour (green, red, blue): ``seq, user, colour``.

    The allow-list filter of the users-per-colour job on its own; untrimmed,
    so ``' red'`` is not allowed.
    """
    return kept_votes(read_votes(spark, source_dir))


def rejected_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of votes the users-per-colour jobs cannot split.

    Columns ``seq, reason`` with reason ``null_value`` or ``no_colour``.
    """
    return vote_rejects(read_votes(spark, source_dir))


def current_preference_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change to the users-per-colour counts, one row per step.

    Kept votes are applied in ``seq`` order. A vote by a user who already
    had a colour gives a row ``step 0`` with the old colour's count after the
    user left it; every vote gives a row ``step 1`` with the new colour's
    count after the user joined. Columns ``seq, step, colour, count``.

    The old colour is the user's previous kept vote (hot-user-safe
    ``previous_value``); the counts are running sums of +1/-1 per colour
    (``running_aggregates``), which with three colours must not run as one
    window per colour.
    """
    kept = materialize(kept_votes(read_votes(spark, source_dir)))
    return preference_changes(previous_value(kept, ["user"], "seq", "colour", "old"))


def preference_changes(votes: DataFrame) -> DataFrame:
    """``seq, step, colour, count`` of the users per colour after each change.

    ``votes`` has ``seq``, ``colour`` and the ``old`` colour of the vote's
    user, null if they had none. Counts start at 0.
    """
    steps = votes.select(
        "seq",
        F.explode(
            F.filter(
                F.array(
                    F.when(
                        F.col("old").isNotNull(),
                        F.struct(F.lit(0).alias("step"), F.col("old").alias("colour"), F.lit(-1).alias("delta")),
                    ),
                    F.struct(F.lit(1).alias("step"), F.col("colour").alias("colour"), F.lit(1).alias("delta")),
                ),
                lambda s: s.isNotNull(),
            )
        ).alias("s"),
    ).select("seq", "s.step", "s.colour", "s.delta")
    ordered = materialize(steps.withColumn("_ord", F.col("seq") * 2 + F.col("step")))
    counted = running_aggregates(
        ordered,
        ["colour"],
        "_ord",
        [sum_of("delta", "count")],
        block_of=F.floor(F.col("seq") / F.lit(1 << 16)).cast("bigint"),
    )
    return counted.select(
        "seq", F.col("step").cast("int").alias("step"), "colour", F.col("count").cast("bigint").alias("count")
    )


def fan_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both branches of one cleaned vote stream: ``branch, colour, count``.

    Branch ``votes`` counts every accepted vote per colour; branch ``users``
    counts users per current allowed colour. The input is read and cleaned
    once into a checkpointed table that both branches aggregate.
    ``run_fan_out`` writes each branch to its own output.
    """
    cleaned = materialize(accepted_votes(read_votes(spark, source_dir)))
    votes = cleaned.groupBy("colour").agg(F.count(F.lit(1)).alias("count"))
    users = users_per_colour(cleaned.where(F.col("colour").isin(list(ALLOWED_COLOURS))))
    return votes.select(F.lit("votes").alias("branch"), "colour", "count").unionByName(
        users.select(F.lit("users").alias("branch"), "colour", "count")
    )


def run_fan_out(spark: SparkSession, source_dir: str, votes_out: str, users_out: str) -> None:
    """Clean the votes once (checkpointed) and write each branch to its own new output."""
    cleaned = materialize(accepted_votes(read_votes(spark, source_dir)))
    write_table(count_by_key(cleaned, key="colour", value=None), votes_out)
    write_table(users_per_colour(filter_allowed(cleaned, "colour", ALLOWED_COLOURS)), users_out)


def stage_votes(spark: SparkSession, source_dir: str, staged_path: str) -> None:
    """Write kept votes to a new location as a log keyed by user, carrying each vote's ``seq``."""
    kept = kept_votes(read_votes(spark, source_dir, ("seq", "value", "ts")), keep=("seq", "ts"))
    write_table(kept.select("seq", F.col("user").alias("key"), F.col("colour").alias("value"), "ts"), staged_path)


def read_staged_table(spark: SparkSession, staged_path: str) -> DataFrame:
    """The staged log read back as its current table: latest vote per user."""
    staged = spark.read.parquet(staged_path)
    return apply_tombstones(staged.select("key", "value", "seq")).select(
        F.col("key").alias("user"), F.col("value").alias("colour"), "seq"
    )


def stage_through(spark: SparkSession, source_dir: str, staged_path: str | None = None) -> DataFrame:
    """Stage cleaned votes keyed by user, then read them back as a table.

    Columns ``user, colour, seq``. The staged log is written under the
    session's checkpoint folder unless ``staged_path`` is given; writing it
    also cuts the lineage between the two halves.
    """
    path = staged_path or fresh_dir(spark, "staged-votes")
    stage_votes(spark, source_dir, path)
    return read_staged_table(spark, path)


def votes_join_preferences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each accepted vote with the user's stored colour as of the vote's time.

    Columns ``seq, user, colour, stored``: ``stored`` is the value of the
    preference changelog record for that user with the greatest ``ts`` not
    after the vote's ``ts`` (ties to the higher ``seq``), or null.
    """
    # The join reads the cleaned votes twice (their buckets and their rows),
    # so they are checkpointed once rather than de-duplicated twice.
    votes = materialize(
        accepted_votes(read_votes(spark, source_dir, ("seq", "value", "ts")), keep=("seq", "ts"))
    )
    changelog = read_log(spark, source_dir, CHANGELOG_TABLE).select("seq", "key", "value", "ts")
    joined = asof_join(votes, changelog, "user", "key", "ts", "ts", "seq", "value", "stored")
    return joined.select("seq", "user", "colour", "stored")


def run_vote_count(spark: SparkSession, source_dir: str, out_path: str, quarantine_path: str) -> None:
    """Write the vote tally and the quarantine of votes without a colour field."""
    raw = read_votes(spark, source_dir)
    write_table(accepted_votes(raw).groupBy("colour").agg(F.count(F.lit(1)).alias("count")), out_path)
    write_table(vote_rejects(raw, comma_filter=False), quarantine_path)


def run_current_preference_count(
    spark: SparkSession, source_dir: str, out_path: str, quarantine_path: str, staged_path: str | None = None
) -> None:
    """Stage cleaned votes keyed by user, count users per current colour from
    the staged log, and write the quarantine of votes without a colour."""
    path = staged_path or fresh_dir(spark, "staged-votes")
    stage_votes(spark, source_dir, path)
    staged = spark.read.parquet(path).select("seq", F.col("key").alias("user"), F.col("value").alias("colour"))
    write_table(users_per_colour(staged), out_path)
    write_table(rejected_votes(spark, source_dir), quarantine_path)


# Expected results as DuckDB SQL. Vote fields: trailing commas removed, then the first
# and second comma fields, lower-cased (with the same two patches of DuckDB's
# lower() as the word counts).
_FIELDS = f"""
  SELECT seq, ts, {_duck_lower("split_part(s, ',', 1)")} AS usr, {_duck_lower("split_part(s, ',', 2)")} AS colour
  FROM (SELECT seq, ts, regexp_replace(value, ',+$', '') AS s
        FROM (SELECT DISTINCT seq, value, ts FROM colour_votes) WHERE value IS NOT NULL)
  WHERE contains(s, ',')
"""

VOTE_COUNT_SQL = f"SELECT colour, count(*) AS count FROM ({_FIELDS}) GROUP BY colour"

EXTRACT_PAIRS_SQL = f'SELECT seq, usr AS "user", colour FROM ({_FIELDS})'

REJECTED_VOTES_SQL = """
SELECT seq, CASE WHEN value IS NULL THEN 'null_value' ELSE 'no_colour' END AS reason
FROM (SELECT DISTINCT seq, value FROM colour_votes)
WHERE value IS NULL OR (contains(value, ',') AND NOT contains(regexp_replace(value, ',+$', ''), ','))
"""

CURRENT_PREFERENCE_COUNT_SQL = f"""
WITH kept AS (SELECT * FROM ({_FIELDS}) WHERE colour IN ('green', 'red', 'blue')),
     cur AS (SELECT usr, arg_max(colour, seq) AS colour FROM kept GROUP BY usr)
SELECT c.colour, count(cur.usr) AS count
FROM (SELECT DISTINCT colour FROM kept) c LEFT JOIN cur USING (colour)
GROUP BY c.colour
"""

FAN_OUT_SQL = f"""
SELECT 'votes' AS branch, colour, count(*) AS count FROM ({_FIELDS}) GROUP BY colour
UNION ALL
SELECT 'users' AS branch, colour, count FROM ({CURRENT_PREFERENCE_COUNT_SQL})
"""

CURRENT_PREFERENCE_UPDATES_SQL = f"""
WITH kept AS (SELECT seq, usr, colour FROM ({_FIELDS}) WHERE colour IN ('green', 'red', 'blue')),
     prev AS (SELECT seq, colour, lag(colour) OVER (PARTITION BY usr ORDER BY seq) AS old FROM kept),
     steps AS (SELECT seq, 0 AS step, old AS colour, -1 AS delta FROM prev WHERE old IS NOT NULL
               UNION ALL SELECT seq, 1 AS step, colour, 1 AS delta FROM prev)
SELECT seq, CAST(step AS INTEGER) AS step, colour,
       CAST(sum(delta) OVER (PARTITION BY colour ORDER BY seq, step ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM steps
"""

STAGE_THROUGH_SQL = f"""
SELECT usr AS "user", arg_max(colour, seq) AS colour, max(seq) AS seq
FROM ({_FIELDS}) WHERE colour IN ('green', 'red', 'blue')
GROUP BY usr
"""

VOTES_JOIN_PREFERENCES_SQL = f"""
SELECT v.seq, v.usr AS "user", v.colour,
       (SELECT c.value FROM preference_changelog c
        WHERE c.key = v.usr AND c.ts <= v.ts
        ORDER BY c.ts DESC, c.seq DESC LIMIT 1) AS stored
FROM ({_FIELDS}) v
"""

# Trimming strips Unicode white space (and the separators U+001C..U+001F).
_EDGE = "'^[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\pZ]+|[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\pZ]+$', '', 'g'"

CURRENT_PREFERENCE_COUNT_TRIMMED_SQL = f"""
WITH kept AS (
  SELECT seq, regexp_replace(usr, {_EDGE}) AS usr, regexp_replace(colour, {_EDGE}) AS colour FROM ({_FIELDS})),
     allowed AS (SELECT * FROM kept WHERE colour IN ('green', 'red', 'blue')),
     cur AS (SELECT usr, arg_max(colour, seq) AS colour FROM allowed GROUP BY usr)
SELECT c.colour, count(cur.usr) AS count
FROM (SELECT DISTINCT colour FROM allowed) c LEFT JOIN cur USING (colour)
GROUP BY c.colour
"""

ALLOWED_VOTES_SQL = f"""
SELECT seq, usr AS "user", colour FROM ({_FIELDS}) WHERE colour IN ('green', 'red', 'blue')
"""
