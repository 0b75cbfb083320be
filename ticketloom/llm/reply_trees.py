"""Select the best root-to-leaf paths in reply trees using pointer-doubling self-joins.

The upward traversal computes each message's path length and score, and builds ancestor tables at distances 1, 2,
4, ... Only the selected leaves are then expanded into full paths from those tables. Neither traversal shuffles
message text, and a tree of depth d takes about 2 log d joins regardless of its message or branch count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.llm.frames import text_or_empty
from ticketloom.operators.joins import join_skewed, split_by_presence
from ticketloom.operators.ordering import top_per_key, with_rank
from ticketloom.workspace import materialize

# Trees with at most this many messages are joined to their texts in one task. Larger trees are partitioned by path.
SMALL_TREE_THRESHOLD = 1000


def select_best_paths(messages_df: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return one row per message on each tree's top `branches` paths, or on all paths if `branches` is `None`.

    `messages_df` has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns are ignored. The
    result has `tree_id`, `leaf_id`, the path's 1-based `rank` and mean `score`, a 0-based `turn`, `role` and `text`.

    Score ties are broken by longer path, then smaller leaf id. A message with a null or missing parent is a root.
    Messages in a cycle and their descendants are excluded. A null role or text becomes an empty string, a null or
    NaN score becomes 0, and null ids are treated as regular values. Rows are deduplicated on `tree_id` and
    `message_id`, keeping the first when ordered by parent, role, text and score.
    """
    return build_partitioned_paths(messages_df, branches).drop("part")


def build_partitioned_paths(
    messages_df: DataFrame,
    branches: int | None = 1,
    small_tree: int = SMALL_TREE_THRESHOLD,
) -> DataFrame:
    """Return the rows of `select_best_paths`, partitioned by an additional `part` column.

    All rows of a path share the same `part`, regardless of the `small_tree` threshold.
    """
    deduped_df = _deduplicate_messages(messages_df)
    parent_key = F.when(
        F.col("parent_id").isNotNull(),
        F.struct("node.tree_id", F.col("parent_id").alias("message_id")),
    )
    nodes_df = materialize(
        deduped_df.select("node", parent_key.alias("above"), "score"), "reply-links"
    )
    rooted_df, ancestor_tables = _build_ancestor_tables(
        nodes_df.withColumn("length", F.lit(1))
    )
    parents_df = nodes_df.select(F.col("above").alias("node")).distinct()
    leaves_df = join_skewed(rooted_df, parents_df, ["node"], "left_anti").select(
        F.struct("node.tree_id").alias("tree"),
        F.col("node.message_id").alias("leaf_id"),
        "node",
        (F.col("length") - 1).alias("turn"),
        (F.col("score") / F.col("length")).alias("score"),
    )
    order_by = [F.desc("score"), F.desc("turn"), "leaf_id"]
    if branches is None:
        selected_df = with_rank(leaves_df, ["tree"], order_by, "rank")
    else:
        selected_df = top_per_key(leaves_df, ["tree"], order_by, branches, "rank")
    tree_key = F.struct("node.tree_id").alias("tree")
    large_trees_df = materialize(
        nodes_df.groupBy(tree_key).count().filter(F.col("count") > small_tree),
        "large-trees",
    )
    texts_df = deduped_df.select(
        tree_key, "node", F.struct("role", "text").alias("said")
    )
    return _join_message_texts(
        materialize(_expand_paths(selected_df, ancestor_tables), "reply-paths"),
        texts_df,
        large_trees_df,
    ).select(
        "tree.tree_id",
        "leaf_id",
        F.col("rank").cast("long"),
        "score",
        "turn",
        "said.*",
        "part",
    )


def _join_message_texts(
    paths_df: DataFrame, texts_df: DataFrame, large_trees_df: DataFrame
) -> DataFrame:
    """Add each node's role and text as `said`. Small trees are joined and partitioned by `part` in one shuffle."""
    (large_paths_df, small_paths_df), (large_texts_df, small_texts_df) = (
        split_by_presence(df, large_trees_df, "tree") for df in (paths_df, texts_df)
    )
    joined_df = join_skewed(large_paths_df, large_texts_df.drop("tree"), ["node"])
    by_path_df = joined_df.withColumn("part", F.xxhash64("tree", "rank"))
    by_tree_df = small_paths_df.unionByName(
        small_texts_df, allowMissingColumns=True
    ).withColumn("part", F.xxhash64("tree"))
    text_first_window = Window.partitionBy("part", "node").orderBy(
        F.asc_nulls_first("turn")
    )
    return (
        by_tree_df.unionByName(by_path_df)
        .repartition("part")
        .withColumn(
            "said",
            F.first("said").over(
                text_first_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(F.col("turn").isNotNull())
    )


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate on the `node` key (`tree_id`, `message_id`), shuffling text only for possible duplicates."""
    content = F.struct(
        F.col("parent_id")
        .cast(messages_df.schema["message_id"].dataType)
        .alias("parent_id"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
        F.nanvl(F.zeroifnull("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    keyed_df = messages_df.select(
        F.struct("tree_id", "message_id").alias("node"), content.alias("content")
    )
    duplicate_keys_df = materialize(
        keyed_df.groupBy("node").count().filter("count > 1"), "repeated-messages"
    )
    candidates_df, unique_df = split_by_presence(keyed_df, duplicate_keys_df, "node")
    deduped_df = candidates_df.groupBy("node").agg(F.min("content").alias("content"))
    return unique_df.select("node", "content.*").union(
        deduped_df.select("node", "content.*")
    )


def _build_ancestor_tables(segments_df: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the messages that reach a root and, per iteration k, a table of each node's ancestor 2 ** k levels up.

    Each segment row aggregates `length` messages, from `node` up to but excluding its ancestor `above`, which is
    null once the segment reaches a root.
    """
    has_ancestor = F.col("above").isNotNull()
    upper_segment = F.col("upper")
    node_keys_df = segments_df.select(
        F.col("node").alias("above"), F.lit(True).alias("exists")
    )
    joined_df = join_skewed(
        segments_df.filter(has_ancestor), node_keys_df, ["above"], "left"
    )
    current_df = materialize(
        joined_df.withColumn("above", F.when(F.col("exists"), F.col("above"))).drop(
            "exists"
        ),
        "reply-stretches",
    )
    rooted_df = segments_df.filter(~has_ancestor)
    ancestor_tables = []
    prev_pending_count = None
    while True:
        rooted_df = rooted_df.unionByName(current_df.filter(~has_ancestor))
        pending_df = current_df.filter(has_ancestor)
        # In a forest, at least one message reaches its root per iteration, so no progress means only cycles remain.
        pending_count = pending_df.count()
        if pending_count in (0, prev_pending_count):
            return rooted_df, ancestor_tables
        prev_pending_count = pending_count
        ancestor_tables.append(pending_df.select("node", "above"))
        lookup_df = rooted_df.unionByName(pending_df).select(
            F.col("node").alias("above"),
            F.struct("above", "length", "score").alias("upper"),
        )
        current_df = materialize(
            join_skewed(pending_df, lookup_df, ["above"]).select(
                "node",
                "upper.above",
                *(
                    (F.col(name) + upper_segment[name]).alias(name)
                    for name in ("length", "score")
                )
            ),
            "reply-stretches",
        )


def _expand_paths(leaves_df: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per `node` and `turn` on its path. Each join adds midpoints between known nodes."""
    paths_df = leaves_df
    for level, ancestors_df in reversed(list(enumerate(ancestor_tables))):
        ancestor = F.struct(
            F.col("above").alias("node"), (F.col("turn") - 2**level).alias("turn")
        )
        paths_df = (
            join_skewed(paths_df, ancestors_df, ["node"], "left")
            .select(
                "tree",
                "leaf_id",
                "rank",
                "score",
                F.inline(F.array(F.struct("node", "turn"), ancestor)),
            )
            .filter(F.col("turn") >= 0)
        )
    return paths_df
