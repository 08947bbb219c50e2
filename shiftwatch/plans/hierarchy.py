"""Leader hierarchy: chains up to the top, team sizes and roll-ups by ancestor.

The hierarchy is walked with iterative joins, one level per round, over the
distinct (login, supervisor) pairs. The number of rounds is the depth of the
hierarchy (a handful), not the number of rows; each round's result is
checkpointed to the shared folder so lineage stays short and a lost executor
recomputes one round, not the whole walk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions.policy import YES
from shiftwatch.session import bounded_broadcast


def _supervisor_pairs(users: DataFrame) -> DataFrame:
    return users.select("userid", "supervisor").where(F.col("userid").isNotNull()).distinct()


def _login_info(users: DataFrame) -> DataFrame:
    """Per login: number of distinct supervisors (NULL counts as one) and the supervisor if unique."""
    pairs = _supervisor_pairs(users)
    return pairs.groupBy("userid").agg(
        (F.countDistinct("supervisor") + F.max(F.col("supervisor").isNull().cast("int"))).alias("n_sup"),
        F.max("supervisor").alias("sup"),
    )


def leader_chain(users: DataFrame) -> DataFrame:
    """For every roster login: status of its leader chain, depth and top login.

    Walking from a login to its supervisor, the walk ends at the first of:
    a login with several distinct supervisors ('ambiguous'), a login met
    twice ('cycle'), a login without supervisor ('top' at depth 0, else
    'ok'), or a supervisor missing from the roster ('broken').
    """
    info = _login_info(users).checkpoint()
    on_roster = info.select(F.col("userid").alias("r_login"))
    info_b = bounded_broadcast(
        info.join(on_roster.withColumnRenamed("r_login", "sup_login"), F.col("sup") == F.col("sup_login"), "left")
        .select("userid", "n_sup", "sup", F.col("sup_login").isNotNull().alias("sup_on_roster"))
        .withColumnRenamed("userid", "cur")
    )
    active = info.select(
        F.col("userid"),
        F.col("userid").alias("cur"),
        F.lit(0).alias("depth"),
        F.array().cast("array<string>").alias("path"),
    )
    finished = []
    # Every walk ends: at the latest, it meets a login twice.
    while not finished or not active.isEmpty():
        step = active.join(info_b, "cur")
        status = (
            F.when(F.array_contains("path", F.col("cur")), "cycle")
            .when(F.col("n_sup") >= 2, "ambiguous")
            .when(F.col("sup").isNull(), F.when(F.col("depth") == 0, "top").otherwise("ok"))
            .when(~F.col("sup_on_roster"), "broken")
        )
        step = step.withColumn("status", status).checkpoint()
        done = step.where(F.col("status").isNotNull()).select(
            "userid",
            "status",
            F.when(F.col("status").isin("cycle", "ambiguous"), None).otherwise(F.col("depth")).cast("int").alias("depth"),
            F.when(F.col("status").isin("cycle", "ambiguous"), None).otherwise(F.col("cur")).alias("root"),
        )
        finished.append(done)
        active = step.where(F.col("status").isNull()).select(
            "userid",
            F.col("sup").alias("cur"),
            (F.col("depth") + 1).alias("depth"),
            F.concat("path", F.array("cur")).alias("path"),
        )
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result


def _upward_edges(users: DataFrame) -> DataFrame:
    edges = _supervisor_pairs(users).where(F.col("supervisor").isNotNull())
    return edges.select(F.col("userid").alias("e_from"), F.col("supervisor").alias("e_to")).checkpoint()


def ancestor_pairs(edges: DataFrame) -> DataFrame:
    """(login, ancestor) for everyone above a login; a login in a cycle is its own ancestor too.

    Each round goes one step up from the pairs that the last one found for the first time, so the work
    follows the number of pairs, however many ways lead from one login to another. Ancestors missing
    from the roster but named as a supervisor are included.
    """
    upward = bounded_broadcast(edges)
    found = new = edges.select(F.col("e_from").alias("login"), F.col("e_to").alias("ancestor"))
    while not new.isEmpty():
        onward = new.join(upward, F.col("ancestor") == F.col("e_from")).select("login", F.col("e_to").alias("ancestor")).distinct()
        new = onward.join(found, ["login", "ancestor"], "left_anti").checkpoint()
        found = found.unionByName(new)
    return found


def deepest_reports(edges: DataFrame, looped: DataFrame) -> DataFrame:
    """(ancestor, steps): the largest number of steps from a login up to each ancestor, meeting no login twice.

    ``looped`` lists the logins (userid) that lie in a cycle. Only these can be met twice, so only they are
    remembered on the way, and ways that differ in others are followed as one.
    """
    marked = edges.join(looped.select(F.col("userid").alias("e_to"), F.lit(True).alias("to_loop")), "e_to", "left")
    marked = marked.join(looped.select(F.col("userid").alias("e_from"), F.lit(True).alias("from_loop")), "e_from", "left").checkpoint()
    upward, no_one = bounded_broadcast(marked), F.array().cast("array<string>")
    kept = lambda mark, login: F.when(F.col(mark), F.array(login)).otherwise(no_one)
    walks = marked.where("e_from != e_to").select(F.col("e_from").alias("login"), F.col("e_to").alias("ancestor"), F.array_sort(F.concat(kept("from_loop", "e_from"), kept("to_loop", "e_to"))).alias("met")).checkpoint()
    steps, rounds = 1, []
    while not walks.isEmpty():
        rounds.append(walks.select("ancestor").distinct().withColumn("steps", F.lit(steps)))
        onward = walks.join(upward, F.col("ancestor") == F.col("e_from")).where(~F.array_contains("met", F.col("e_to")))
        walks = onward.select("login", F.col("e_to").alias("ancestor"), F.array_sort(F.concat("met", kept("to_loop", "e_to"))).alias("met")).distinct().checkpoint()
        steps += 1
    every = reduce(DataFrame.unionByName, rounds) if rounds else walks.select("ancestor", F.lit(0).alias("steps"))
    return every.groupBy("ancestor").agg(F.max("steps").alias("steps"))


def team_size_rollup(users: DataFrame) -> DataFrame:
    """Direct and all-level reports, and the deepest report, per roster leader."""
    edges = _upward_edges(users)
    pairs = ancestor_pairs(edges).checkpoint()
    looped = pairs.where("login = ancestor").select(F.col("login").alias("userid"))
    roster = users.select(F.col("userid").alias("r_login")).distinct()
    direct = (
        _supervisor_pairs(users)
        .where(F.col("supervisor").isNotNull())
        .groupBy(F.col("supervisor").alias("userid"))
        .agg(F.countDistinct("userid").alias("direct_reports"))
    )
    below = pairs.where("login != ancestor").groupBy(F.col("ancestor").alias("userid")).agg(F.count("*").alias("all_reports"))
    deepest = deepest_reports(edges, looped).select(F.col("ancestor").alias("userid"), F.col("steps").alias("max_depth_below"))
    leads = (
        _supervisor_pairs(users)
        .where(F.col("supervisor").isNotNull())
        .select(F.col("supervisor").alias("userid"))
        .distinct()
        .join(roster, F.col("userid") == F.col("r_login"), "left_semi")
    )
    return (
        leads.join(direct, "userid", "left")
        .join(below, "userid", "left")
        .join(deepest, "userid", "left")
        .select(
            "userid",
            F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
            F.coalesce("all_reports", F.lit(0)).cast("bigint").alias("all_reports"),
            F.coalesce("max_depth_below", F.lit(0)).cast("int").alias("max_depth_below"),
        )
    )


def overtime_by_manager_tree(flags_daily: DataFrame, users: DataFrame) -> DataFrame:
    """Both-grace flagged worker-days counted once for every ancestor of the worker."""
    closure = ancestor_pairs(_upward_edges(users)).where("login != ancestor")
    flagged = flags_daily.where(F.col("both_grace") == YES).select("userid", "reportdate")
    return (
        flagged.join(closure, F.col("userid") == F.col("login"))
        .groupBy("ancestor")
        .agg(F.count(F.lit(1)).alias("flagged_days"), F.countDistinct("userid").alias("workers"))
    )
