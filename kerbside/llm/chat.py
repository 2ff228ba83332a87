"""Format reply trees as conversations with a loss mask, using only built-in Spark functions.

A message has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. A turn
is rendered as ``<turn>role<text>content</turn>`` plus a newline. Any of the three markers in a role
or text is escaped by inserting a backslash after its ``<``. A marker that already has backslashes
there gets one more, so escaping is always reversible and all other text is unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.columns import sanitise_text
from kerbside.operators.keyed import top_row_per_key
from kerbside.operators.ranking import number_rows, top_rows
from kerbside.operators.skew import build_hot_key_filter, skew_join, with_group_totals
from kerbside.scratch import staged

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"

_MARKER_TAIL = r"(\\*(?:turn|text|/turn)>)"
_MESSAGE = ["conv_id", "message_id"]
_PATH = ["conv_id", "branch_rank", "leaf_id", "branch_score"]

# Sentinel that makes null turn numbers sort last.
_UNNUMBERED = 2**63 - 1

# Conversations large enough to cause a straggler task are rendered in chunks of this many turns.
PIECE_TURNS = 1024

# Spans are looked up in segments of this many characters to avoid scanning from the start.
_STRETCH = 256


def escape(text: Column) -> Column:
    """Escape all turn markers in the text."""
    return F.regexp_replace(text, "<" + _MARKER_TAIL, r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\" + _MARKER_TAIL, "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, BODY, 1), F.lit(len(OPEN) + 1))
        text = F.substring_index(turn, BODY, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""

    def extract_span(segments: Column, span: Column) -> Column:
        first = F.floor(span["start"] / _STRETCH)
        offset = span["start"] % _STRETCH
        count = F.ceil((offset + span["length"]) / _STRETCH)
        excerpt = F.array_join(
            F.slice(segments, (first + 1).cast("int"), count.cast("int")), ""
        )
        return unescape(F.substr(excerpt, offset + 1, span["length"]))

    wrapped = F.array(
        F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_STRETCH}}}+"), 0)
    )
    return F.transform(
        wrapped, lambda segs: F.transform(spans, lambda s: extract_span(segs, s))
    )[0]


def digest_conversations(chats: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums for round-trip validation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` over every newline-terminated role and text,
    ``loss_chars`` and ``loss_sha256`` of the text in the loss spans, and ``formatted_chars``.
    """
    formatted = F.col("formatted")
    newline = F.lit("\n")
    parsed_df = chats.select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        F.array_join(extract_loss_texts(formatted, F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def format_conversations(
    messages: DataFrame, branches: int = 1, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render each path chosen by ``select_best_paths`` as one formatted string.

    Returns ``conv_id``, ``branch_rank``, ``leaf_id``, ``branch_score``, ``n_turns``, ``formatted``
    and ``loss_spans``: the zero-based ``start`` and the ``length``, in code points, of each text
    whose role is in ``loss_roles``. Large trees are rendered across many tasks; only the rendered
    chunks of a selected path are merged in a single task.

    A null role or text is treated as empty. Rows with the same ids are deduplicated, keeping the
    highest score. Texts and paths may have any length. Empty input gives empty output, and extra
    columns are ignored.
    """
    paths = staged(select_best_paths(messages, branches))
    selected_df = _deduplicate_messages(messages, "role", "text").join(
        paths, _MESSAGE, "semi"
    )
    return _render(
        paths, selected_df, loss_roles, build_hot_key_filter(paths, ["conv_id"])
    )


def format_log(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format a flat log of ``conv_id``, ``turn``, ``role`` and ``text``.

    Works like ``format_conversations``, with each turn replying to the previous one. Every row with
    a ``conv_id`` is kept, including duplicates. Null turns sort last, and ties are broken by role
    and text, nulls last. Texts are shuffled once, except in very long logs, which are first
    numbered with a range sort.
    """
    message_id = F.coalesce(F.col("turn").cast("long"), F.lit(_UNNUMBERED)).alias(
        "message_id"
    )
    messages = turns.dropna(subset="conv_id").select(
        "conv_id", message_id, "role", "text"
    )
    if (is_hot := build_hot_key_filter(messages, ["conv_id"])) is None:
        edges = _chained(messages)
    else:
        cold_df = messages.filter(~is_hot)
        numbered_df = number_rows(
            messages.filter(is_hot), [*_MESSAGE, *_tiebreak_order()], "place"
        )
        hot_df = numbered_df.select(
            "conv_id", F.col("place").alias("message_id"), "role", "text"
        )
        edges = _chained(cold_df).union(
            hot_df.select(*_MESSAGE, F.col("message_id") - 1)
        )
        messages = cold_df.union(hot_df)
    return _render(
        select_best_paths(edges.withColumn("score", F.lit(0))),
        messages,
        loss_roles,
        is_hot,
    )


def _chained(said: DataFrame) -> DataFrame:
    previous_id = F.lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    return said.select(*_MESSAGE).distinct().withColumn("parent_id", previous_id)


def _tiebreak_order() -> list[Column]:
    return [F.asc_nulls_last("role"), F.asc_nulls_last("text")]


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return a row per message on the top ``branches`` root-to-leaf paths of each conversation.

    Paths are ranked by mean message score; ties go to the longer path and then to the lower leaf
    id. Returns ``conv_id``, ``branch_rank``, ``leaf_id``, ``branch_score``, ``message_id`` and
    ``depth``, which is 1 at the root. The text column is not read.

    A message whose parent is null or missing is a root, and a null score counts as 0. Messages with
    a null ``conv_id`` or ``message_id``, or whose ancestors form a cycle, are excluded.
    """
    paths, jump_tables = _build_paths_by_doubling(
        _init_paths(_deduplicate_messages(messages))
    )
    rank_order = [F.desc("branch_score"), F.desc("depth"), "leaf_id"]
    top_paths = top_rows(paths, rank_order, branches, per=["conv_id"])
    return _expand_path_messages(
        top_paths.withColumnRenamed("rank_no", "branch_rank"), jump_tables
    )


def _deduplicate_messages(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the highest-scoring row for each message, with its parent id and ``extra_cols``."""
    score = F.zeroifnull(F.col("score").cast("double")).alias("score")
    valid_df = messages.dropna(subset=_MESSAGE).select(
        *_MESSAGE, score, "parent_id", *extra_cols
    )
    return top_row_per_key(valid_df, _MESSAGE, by=["score", "parent_id"])


def _init_paths(nodes: DataFrame) -> DataFrame:
    """Initialise a single-turn path for each message, with its parent id in ``above``."""
    parents = nodes.select("conv_id", F.col("parent_id").alias("message_id")).distinct()
    return nodes.join(
        parents.withColumn("answered", F.lit(True)), _MESSAGE, "left"
    ).select(
        *_MESSAGE,
        F.col("answered").isNull().alias("is_leaf"),
        F.col("parent_id").alias("above"),
        F.lit(1).cast("long").alias("depth"),
        "score",
    )


def _build_paths_by_doubling(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return all root-to-leaf paths and, for each k, a jump table of ancestors 2**k levels up.

    Uses pointer doubling: each self-join extends an incomplete path with the path ending at its
    next ancestor. A conversation drops out once the path length exceeds its ``size``. Any path
    still incomplete at that point contains a cycle.
    """
    paths = staged(
        with_group_totals(staged(edges), ["conv_id"], F.count("*").alias("size"))
    )
    is_complete = F.col("above").isNull()
    complete_df = paths.filter(is_complete)
    jump_tables = []
    while True:
        is_active = F.col("size") >= 2 ** len(jump_tables)
        if (incomplete_df := paths.filter(is_active & ~is_complete)).isEmpty():
            break
        jump_tables.append(incomplete_df.select(*_MESSAGE, "above"))
        ancestor_paths = incomplete_df.union(complete_df.filter(is_active)).select(
            "conv_id",
            F.col("message_id").alias("above"),
            F.struct("above", "depth", "score").alias("upper"),
        )
        totals = {
            name: F.col(name) + F.zeroifnull(f"upper.{name}")
            for name in ("depth", "score")
        }
        paths = staged(
            skew_join(incomplete_df, ancestor_paths, ["conv_id", "above"], "left")
            .withColumns(totals | {"above": F.col("upper.above")})
            .select(*paths.columns)
        )
        complete_df = complete_df.union(paths.filter(is_complete))
    mean_score = (F.col("score") / F.col("depth")).alias("branch_score")
    leaf_id = F.col("message_id").alias("leaf_id")
    return (
        complete_df.filter("is_leaf").select("conv_id", leaf_id, mean_score, "depth"),
        jump_tables,
    )


def _expand_path_messages(paths: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each path from its leaf to a row per message by binary lifting, longest jump first."""
    expanded_df = paths.select(*_PATH, F.col("leaf_id").alias("message_id"), "depth")
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = F.struct(
            F.col("above").alias("message_id"),
            (F.col("depth") - 2**level).alias("depth"),
        )
        expanded_df = (
            expanded_df.join(jump_table, _MESSAGE, "left")
            .select(
                *_PATH, F.inline(F.array(F.struct("message_id", "depth"), ancestor))
            )
            .filter(F.col("depth") > 0)
        )
    return expanded_df


def _render(
    paths: DataFrame, said: DataFrame, loss_roles: Sequence[str], is_hot: Column | None
) -> DataFrame:
    """Render ``paths`` with the messages in ``said``, chunking only the hot conversations."""
    if is_hot is None:
        return _render_unchunked(paths, said, loss_roles)
    paths = staged(paths)
    unchunked_df = _render_unchunked(
        paths.filter(~is_hot), said.filter(~is_hot), loss_roles
    )
    chunks_df = _render_chunks(paths.filter(is_hot), said.filter(is_hot), loss_roles)
    return unchunked_df.unionByName(_put_together(chunks_df))


def _render_unchunked(
    paths: DataFrame, said: DataFrame, loss_roles: Sequence[str]
) -> DataFrame:
    """Render whole paths, using a single shuffle to match, sort and aggregate their turns."""
    path_position = F.struct(*paths.drop(*_MESSAGE).columns).alias("place")
    turns = (
        said.select(*_MESSAGE, "role", "text")
        .unionByName(paths.select(*_MESSAGE, path_position), allowMissingColumns=True)
        .repartition("conv_id")
        .withColumn(
            "places", F.collect_list("place").over(Window.partitionBy(*_MESSAGE))
        )
        .filter(F.isnull("place"))
        .select("conv_id", "role", "text", F.inline("places"))
    )
    return _concat_turns(turns, _PATH, loss_roles)


def _render_chunks(
    paths: DataFrame, said: DataFrame, loss_roles: Sequence[str]
) -> DataFrame:
    num_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = (
        paths.join(said.select(*_MESSAGE, "role", "text"), _MESSAGE)
        .withColumn("piece", F.floor(F.col("depth") / PIECE_TURNS))
        .repartition(num_partitions, "conv_id", "branch_rank", "piece")
    )
    return staged(_concat_turns(turns, [*_PATH, "piece"], loss_roles))


def _put_together(pieces: DataFrame) -> DataFrame:
    window = (
        Window.partitionBy(*_PATH)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = F.transform(
        "loss_spans", lambda s: s.withField("start", s["start"] + F.col("offset"))
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("piece", "formatted")))
    offset = F.zeroifnull(F.sum(F.length("formatted")).over(window)).cast("int")
    return (
        pieces.withColumn("offset", offset)
        .groupBy(*_PATH)
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.array_join(sorted_chunks["formatted"], "").alias("formatted"),
            F.sort_array(F.flatten(F.collect_list(spans))).alias("loss_spans"),
        )
    )


def _concat_turns(
    turns: DataFrame, key: list[str], loss_roles: Sequence[str]
) -> DataFrame:
    """Concatenate the ``turns`` for each ``key`` into one string, ordered by ``depth``."""
    running_window = (
        Window.partitionBy(*key)
        .orderBy("depth", *_tiebreak_order())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rendered = F.concat(
        F.lit(OPEN), escape(sanitise_text("role")), F.lit(BODY), "body", F.lit(CLOSE)
    )
    span = F.struct(
        (F.col("end") - len(CLOSE) - F.length("body")).cast("int").alias("start"),
        F.length("body").alias("length"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "written")))
    return (
        turns.withColumn("body", escape(sanitise_text()))
        .withColumn("written", rendered)
        .withColumn("end", F.sum(F.length("written")).over(running_window))
        .withColumn("span", F.when(F.col("role").isin(*loss_roles), span))
        .groupBy(*key)
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns["written"], "").alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )
