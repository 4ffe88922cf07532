"""Course difficulty and athlete strength ratings, computed with iterative graph algorithms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    struct,
)

from largada.analytics.views import (
    get_results_with_pace,
    get_timed_results,
    with_athlete,
)
from largada.operators.graphs import propagate_values
from largada.operators.sequences import with_previous_value
from largada.sources.tables import Tables
from largada.sources.workspace import Workspace

# Synthetic node that aggregates all unbeaten athletes (dangling nodes). Real node ids are non-negative.
UNBEATEN_NODE_ID = -1


def estimate_course_difficulties(tables: Tables, iterations: int = 10) -> DataFrame:
    """Estimate how much slower than usual each modality's runners were. Values above 1 indicate a slow course.

    Log pace is modelled as athlete ability plus a modality effect, fitted by alternating least squares
    starting from zero effects. Each update is the mean of log pace minus the other term, so both are a
    single propagation step over the same athlete-modality edges.
    """
    results = with_athlete(get_results_with_pace(tables)).select(
        "athlete", "modality_id", log("pace").alias("log_pace")
    )
    workspace = Workspace(results.sparkSession, "difficulty")
    results = workspace.keep(results)
    athletes = _build_nodes(results, "athlete", workspace).selectExpr(
        "athlete", "finishes AS starts", "node AS runner"
    )
    # Courses use negative node ids to avoid collisions with athletes.
    courses = _build_nodes(results, "modality_id", workspace).selectExpr(
        "modality_id", "finishes", "-1 - node AS course"
    )

    def make_mean_residual_edge(
        source_col: str, target_col: str, count_col: str
    ) -> Column:
        return _make_edge(
            col(source_col),
            col(target_col),
            -1 / col(count_col),
            col("log_pace") / col(count_col),
        )

    edge_pair = array(
        make_mean_residual_edge("course", "runner", "starts"),
        make_mean_residual_edge("runner", "course", "finishes"),
    )
    edges = workspace.keep(
        results.join(athletes, "athlete")
        .join(courses, "modality_id")
        .select(inline(edge_pair))
    )
    effects = propagate_values(
        edges,
        courses.selectExpr("course AS node", "0D AS value"),
        2 * iterations,
        workspace,
    )
    course_effects = courses.join(effects.withColumnRenamed("node", "course"), "course")
    return course_effects.select(
        "modality_id", "finishes", exp("value").alias("difficulty")
    )


def compute_athlete_strengths(
    tables: Tables, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute athlete strength as PageRank, with an edge from each finisher to the athlete one place ahead.

    Every athlete starts at 1, and strengths always sum to the number of athletes. Unbeaten athletes are
    dangling nodes, whose strength is distributed evenly. Their sum is tracked in one extra node (Ipsen and Selee,
    "PageRank Computation, with Special Attention to Dangling Nodes", 2007), which gives the same values as
    aggregating it in every iteration, without the extra pass.
    """
    order_columns = ["finish_s", "result_id"]
    results = with_athlete(get_timed_results(tables)).select(
        "athlete", "modality_id", *order_columns
    )
    spark = results.sparkSession
    workspace = Workspace(spark, "strength")
    results = workspace.keep(results)
    athletes = _build_nodes(results, "athlete", workspace)
    with_previous = with_previous_value(
        results.join(athletes, "athlete"),
        "modality_id",
        order_columns,
        "node",
        workspace,
    )
    defeats = with_previous.filter("node != previous").selectExpr(
        "node", "previous AS winner"
    )
    out_degrees = defeats.groupBy("node").agg(count("*").alias("defeats"))
    nodes = workspace.keep(athletes.select("node").join(out_degrees, "node", "left"))

    # A node's initial value is the number of athletes it represents, which also scales its dangling and teleport mass.
    num_athletes, num_unbeaten = nodes.agg(
        count("*"), count_if(col("defeats").isNull())
    ).first()
    unbeaten_node = spark.range(
        UNBEATEN_NODE_ID, UNBEATEN_NODE_ID + 1, numPartitions=1
    ).select("id", lit(float(num_unbeaten)))
    initial_values = nodes.selectExpr("node", "1D AS value").union(unbeaten_node)
    node_size = col("value")
    teleport_edge = _make_edge(
        lit(UNBEATEN_NODE_ID),
        col("node"),
        node_size * damping / max(num_athletes, 1),
        node_size * (1 - damping),
    )

    edges = _build_edges_to_winners(defeats, nodes, damping).union(
        initial_values.select(teleport_edge)
    )
    strengths = propagate_values(
        workspace.keep(edges.select("link.*")), initial_values, iterations, workspace
    )
    return athletes.join(strengths, "node").selectExpr(
        "athlete", "finishes", "value AS strength"
    )


def _build_nodes(results: DataFrame, key: str, workspace: Workspace) -> DataFrame:
    """Count ``finishes`` per key and assign a non-negative ``node`` id, which is cheaper to shuffle than the key."""
    finish_counts = results.groupBy(key).agg(count("*").alias("finishes"))
    return workspace.keep(
        finish_counts.withColumn("node", monotonically_increasing_id())
    )


def _build_edges_to_winners(
    defeats: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Split a loser's strength evenly across defeats. Edges to unbeaten athletes also feed their aggregate node."""
    unbeaten = nodes.filter("defeats IS NULL").selectExpr(
        "node AS winner", f"{UNBEATEN_NODE_ID}L AS lump"
    )
    return (
        defeats.join(nodes, "node")
        .join(unbeaten, "winner", "left")
        .withColumn("target", explode(array("winner", "lump")))
        .filter("target IS NOT NULL")
        .select(
            _make_edge(
                col("node"), col("target"), damping / col("defeats"), lit(0.0)
            ).alias("link")
        )
    )


def _make_edge(
    source: Column, target: Column, weight: Column, offset: Column
) -> Column:
    return struct(
        source.alias("source"),
        target.alias("target"),
        weight.alias("weight"),
        offset.alias("offset"),
    )
