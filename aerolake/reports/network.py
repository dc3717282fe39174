"""The flown route network: how far apart airports are, and which of them matter most.

Flights are reduced to links once. The iterations then run on the links, many steps to a job, and
each job's result is stored to cut the lineage.
"""

from pyspark.sql import DataFrame

from aerolake.functions.flights import IS_FLOWN
from aerolake.functions.sql import double_literal, inline_rows, alias_exprs
from aerolake.operators.joins import lookup_join
from aerolake.operators.stacking import union_by_name
from aerolake.schemas import ROUTE_COLUMNS
from aerolake.sources.scratch import Workspace, materialize

HOPS_PER_JOB = 4
PAGERANK_ITERATIONS_PER_JOB = 8
PAIRS_PER_TASK = 100_000


def route_min_legs(flights: DataFrame) -> DataFrame:
    """The fewest legs from each airport to each other that one airline's own links reach.

    This is a breadth-first search from all airports at once, run until it finds nothing new. The
    searches are spread by airline and start, so a large airline is shared by many tasks.
    """
    # Every airport also gets a free link to itself, through which a step keeps what is known.
    moves = inline_rows(
        [
            {"here": "origin_airport", "there": "destination_airport", "cost": "1"},
            {
                "here": "destination_airport",
                "there": "destination_airport",
                "cost": "0",
            },
        ]
    )
    flown = flights.filter(f"{IS_FLOWN} AND origin_airport != destination_airport")
    links = (
        flown.select("airline", *ROUTE_COLUMNS)
        .distinct()
        .selectExpr("airline", moves)
        .distinct()
    )
    links = materialize(links, "links")

    onward = {"airline": "airline", "destination_airport": "here"}
    cores = flights.sparkSession.sparkContext.defaultParallelism
    reached = links.filter("cost = 1").toDF("airline", *ROUTE_COLUMNS, "min_legs")
    reached = reached.selectExpr("*", "true AS is_new")
    while (
        progress := reached.selectExpr(
            "any(is_new) AS grew", "count(*) AS pairs"
        ).first()
    ).grew:
        tasks = max(cores, progress.pairs // PAIRS_PER_TASK)
        reached = reached.repartition(tasks, "airline", "origin_airport")
        for _ in range(HOPS_PER_JOB):
            reached = (
                lookup_join(reached, links, onward, "inner")
                .filter("cost = 0 OR (is_new AND there != origin_airport)")
                .groupBy(
                    "airline",
                    "origin_airport",
                    *alias_exprs(destination_airport="there"),
                )
                .agg(
                    *alias_exprs(
                        min_legs="min(min_legs + cost)", is_new="min(cost) = 1"
                    )
                )
            )
        reached = materialize(reached, "reached")
    return reached.drop("is_new")


def airport_pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Each airport's departures, arrivals and PageRank, with links weighted by their flights.

    The scores add up to 1, and their errors to less than ``tolerance``. An airport without
    departures passes its score to all airports evenly. That only rescales the solution, so such
    scores are left to drain away and the result is scaled back up.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    routes = materialize(
        flights.filter(IS_FLOWN).groupBy(*ROUTE_COLUMNS).count(), "routes"
    )
    ends = inline_rows(
        [
            {"airport": "origin_airport", "outward": "count", "inward": "0L"},
            {"airport": "destination_airport", "outward": "0L", "inward": "count"},
        ]
    )
    traffic = alias_exprs(departures="sum(outward)", arrivals="sum(inward)")
    airports = materialize(
        routes.selectExpr(ends).groupBy("airport").agg(*traffic), "airports"
    )
    links = lookup_join(
        routes, airports, {"origin_airport": "airport"}, "inner"
    ).selectExpr(
        "origin_airport AS giver",
        "destination_airport AS airport",
        f"{double_literal(damping)} * count / departures AS share",
    )
    with Workspace(flights.sparkSession, "pagerank") as work:
        shares = materialize(
            _compute_pagerank(airports, links, damping, tolerance, work), "scores"
        )
    return lookup_join(airports, shares, {"airport": "airport"}, "inner")


def _compute_pagerank(
    airports: DataFrame,
    links: DataFrame,
    damping: float,
    tolerance: float,
    work: Workspace,
) -> DataFrame:
    """Iterate ``score = 1 + the shares received`` to its fixed point, and scale that to sum to 1.

    Each job starts by rescaling the scores so that as much drains away as is put in, which removes
    the error that would be slowest to fade. Every step shrinks the rest by ``damping`` at least,
    so the change over a job bounds what remains.
    """
    # Through a link to itself, an airport keeps its row and what else is known of it.
    drain = f"if(departures = 0, 1, {double_literal(1 - damping)}) AS own_drain"
    links = work.store(
        union_by_name(
            [links, airports.selectExpr("airport AS giver", "airport", drain)]
        )
    )
    step = alias_exprs(
        score="1 + coalesce(sum(share * score), 0)",
        start="max(if(own_drain IS NULL, NULL, start))",
        drain="max(own_drain)",
    )
    shrinkage = damping**PAGERANK_ITERATIONS_PER_JOB
    scores = airports.selectExpr("airport", "1D AS score")
    scale = 1 / (1 - damping)
    while True:
        rescaled = f"score * {double_literal(scale)}"
        scores = scores.select("airport", *alias_exprs(score=rescaled, start=rescaled))
        for _ in range(PAGERANK_ITERATIONS_PER_JOB):
            givers = scores.withColumnRenamed("airport", "here")
            passed = lookup_join(givers, links, {"here": "giver"}, "inner")
            scores = passed.groupBy("airport").agg(*step)
        scores, seen = work.store_measured(
            scores,
            total="coalesce(sum(score), 1)",
            change="coalesce(sum(abs(score - start)), 0)",
            scale="count(*) / sum(drain * score)",
        )
        if (
            2 * seen["change"] * shrinkage / (1 - shrinkage)
            <= tolerance * seen["total"]
        ):
            return scores.selectExpr(
                "airport", f"score / {double_literal(seen['total'])} AS score"
            )
        scale = seen["scale"]
