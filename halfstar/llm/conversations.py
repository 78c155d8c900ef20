"""Repair conversations so that user and assistant alternate after at most one system message.

Spark functions detect faults and apply edits. The minimum-cost search sees only a two-character
signature per row, never the text. A typical conversation is one part, and its text is shuffled once.

Longer conversations are split into parts that separate tasks repair. Each part is reduced to its
minimum-cost transitions between every pair of states. These become the steps of a higher-level
derivation, which determines each part's entry and exit states in the globally optimal repair.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from string import whitespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    array_prepend,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    get,
    lit,
    posexplode,
    right,
    rpad,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from halfstar.llm.batches import sanitize_text
from halfstar.llm.derivations import (
    BLANK,
    DUPLICATE,
    END,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    Transition,
    collapse_steps,
    find_min_cost_derivation,
    messages,
    get_row_transitions,
    get_end_transitions,
)
from halfstar.llm.expressions import let
from halfstar.operators.joins import having, lacking, lookup, union_all
from halfstar.operators.ranking import with_position
from halfstar.operators.split import number_copies
from halfstar.sources.workspace import materialize

PART_ROWS = 512
SENTENCE_ENDS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
# Marks the step after a conversation's last row in a part signature.
END_MARKER = "$$"

PART_KEY = ("conv_id", "part")
ORDER = ("turn", "role", "text")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
TRANSITIONS_TYPE = "ARRAY<STRUCT<entry INT, exit INT, cost BIGINT, audit STRING>>"
REPAIR_TYPE = (
    "STRUCT<cost BIGINT, audit STRING, messages ARRAY<STRUCT<row INT, role STRING>>>"
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = PART_ROWS
) -> DataFrame:
    """Build repaired ``messages`` per ``conv_id`` from rows of ``turn``, ``role`` and ``text``.

    Each conversation is returned as ``n_parts`` rows with a zero-based ``part`` index, and is split
    only if it exceeds ``part_rows`` rows. To combine parts, sum their counts and concatenate their
    audits and messages.

    A row's fault is the first that applies of ``blank``, ``duplicate`` (same role and text as an
    earlier row) and ``truncated`` (no sentence-ending punctuation). ``gaps`` counts missing turn
    numbers and ``illegal`` counts invalid role transitions; roles are identified by first letter.
    ``audit`` encodes the edits of minimum ``cost`` as Keep, Rerole, Delete and Insert, with ties
    broken by audit sort order. Blank and duplicate rows are always deleted, and inserted messages
    have empty text.

    Null turns sort first, and rows with the same turn sort by role and text. A null role or text is
    treated as empty, null is a valid id, and repeated rows count as duplicates. Text is never
    truncated, extra columns are ignored, and empty input returns no rows. ``gaps`` is null if it
    overflows 64 bits.
    """
    if min(costs) < 0 or costs.insert == 0 or part_rows < 2:
        raise ValueError(
            "No cost may be negative, inserting is not free, and parts take two rows"
        )
    rows = turns.select(
        "conv_id",
        col("turn").cast("bigint"),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    long_convs = materialize(
        rows.groupBy("conv_id").count().where(col("count") > part_rows)
    )
    if long_convs.isEmpty():
        return _repair_parts(_as_single_part(rows), costs)
    unsplit = _as_single_part(lacking(rows, long_convs, "conv_id", salt_by=rows))
    parts = _split_into_parts(
        having(rows, long_convs, "conv_id", salt_by=rows), costs, part_rows
    )
    return _repair_parts(union_all([unsplit, parts]), costs)


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output to one row per conversation, with a message digest.

    ``repaired_sha256`` hashes the newline-joined ``role:text`` of all messages. Partial digests
    cannot be merged, so all parts of a long conversation are streamed through a single task.
    """
    formatted = transform(
        "messages", lambda msg: concat_ws(":", msg["role"], msg["text"])
    )
    lines = when(size("messages") > 0, array_join(formatted, "\n")).alias("lines")
    parts = repaired.select(*PART_KEY, "n_parts", *COUNT_COLUMNS, "audit", lines)
    digest = sha2(coalesce("lines", lit("")), 256).alias("repaired_sha256")
    unsplit = parts.where("n_parts = 1").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    schema = to_arrow_schema(unsplit.schema.toNullable())

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, conv_parts in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist([_summarize_parts(conv_parts)], schema)

    sorted_parts = (
        parts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions(*PART_KEY)
    )
    return unsplit.unionByName(
        sorted_parts.mapInArrow(merge_parts, unsplit.schema.toNullable())
    )


def _summarize_parts(parts: Iterator[dict]) -> dict:
    totals = Counter()
    audits = []
    digest = sha256()
    separator = ""
    for part in parts:
        totals.update(
            {
                name: math.inf if part[name] is None else part[name]
                for name in COUNT_COLUMNS
            }
        )
        audits.append(part["audit"])
        if part["lines"] is not None:
            digest.update((separator + part["lines"]).encode())
            separator = "\n"
    counts = {name: total if total < 2**63 else None for name, total in totals.items()}
    return (
        part
        | counts
        | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
    )


def _as_single_part(rows: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single part."""
    sorted_rows = sort_array(collect_list(struct(*ORDER))).alias("rows")
    dedup_keys = transform("rows", lambda row: struct(row["role"], row["text"]))

    def flag_faults(keys: Column) -> Column:
        return transform(
            "rows",
            lambda row, i: _with_fault(row, array_position(keys, get(keys, i)) <= i),
        )

    return (
        rows.repartition("conv_id")
        .groupBy("conv_id")
        .agg(sorted_rows)
        .select(
            "conv_id",
            lit(0).cast("bigint").alias("part"),
            lit(1).cast("bigint").alias("n_parts"),
            let(dedup_keys, flag_faults).alias("rows"),
            lit(None).cast("STRUCT<turn BIGINT, role STRING>").alias("before"),
            lit(START).alias("entry"),
            lit(END).alias("exit"),
        )
    )


def _split_into_parts(rows: DataFrame, costs: EditCosts, part_rows: int) -> DataFrame:
    """Split into parts, each with its preceding row (``before``) and ``entry``/``exit`` states."""
    indexed = with_position(number_copies(rows), "conv_id", *ORDER, "copy")
    indexed = indexed.withColumn("digest", sha2("text", 256))
    dedup_keys = ("conv_id", "role", "digest")
    first_seen = materialize(
        indexed.groupBy(*dedup_keys).agg(F.min("position").alias("first_said"))
    )
    extents = materialize(
        indexed.groupBy("conv_id").agg(
            F.min("position").alias("start"),
            ceil(count("*") / part_rows).alias("n_parts"),
        )
    )
    joined = lookup(indexed, first_seen, *dedup_keys, salt_by=indexed)
    joined = lookup(joined, extents, "conv_id", salt_by=indexed)
    row = _with_fault(struct(*ORDER), col("first_said") < col("position"))
    part = expr(f"(position - start) DIV {part_rows}").alias("part")
    sorted_rows = sort_array(collect_list(struct("position", row.alias("row"))))["row"]
    parts = materialize(
        joined.groupBy("conv_id", part, "n_parts").agg(sorted_rows.alias("rows"))
    )

    def collapse_part(signature: str) -> list[Transition]:
        return collapse_steps(_build_steps(signature, costs))

    transitions = parts.select(
        *PART_KEY,
        "n_parts",
        _make_arrow_udf(collapse_part, TRANSITIONS_TYPE)(_part_signature()).alias(
            "ways"
        ),
    )
    last_row = element_at("rows", -1).dropFields("text", "fault")
    prev_rows = parts.select(
        "conv_id", (col("part") + 1).alias("part"), last_row.alias("before")
    )
    return lookup(
        lookup(parts, prev_rows, *PART_KEY),
        _resolve_boundary_states(transitions, part_rows),
        *PART_KEY,
    )


def _resolve_boundary_states(steps: DataFrame, group_size: int) -> DataFrame:
    """Find each part's ``entry`` and ``exit`` in the minimum-cost derivation over all ``ways``."""

    def parse_steps(group: list[list[dict]]) -> list[list[Transition]]:
        return [
            [Transition(**fields) for fields in transitions] for transitions in group
        ]

    def collapse_group(group: list[list[dict]]) -> list[Transition]:
        return collapse_steps(parse_steps(group))

    def find_best_path(
        group: list[list[dict]], entry: int, exit_: int
    ) -> list[Transition]:
        return find_min_cost_derivation(parse_steps(group), entry, exit_)

    sorted_steps = sort_array(collect_list(struct("part", "ways")))["ways"].alias(
        "steps"
    )
    group_id = expr(f"part DIV {group_size}")
    n_groups = ceil(col("n_parts") / group_size)
    grouped = steps.groupBy("conv_id", group_id, n_groups).agg(sorted_steps)
    groups = materialize(grouped.toDF(*PART_KEY, "n_parts", "steps"))

    resolved = groups.where("n_parts = 1").withColumns(
        {"entry": lit(START), "exit": lit(END)}
    )
    if not (unresolved := groups.where("n_parts > 1")).isEmpty():
        parent_steps = unresolved.withColumn(
            "ways", _make_arrow_udf(collapse_group, TRANSITIONS_TYPE)("steps")
        )
        resolved = resolved.unionByName(
            lookup(
                unresolved,
                _resolve_boundary_states(parent_steps, group_size),
                *PART_KEY,
            )
        )
    best_path = _make_arrow_udf(find_best_path, TRANSITIONS_TYPE)(
        "steps", "entry", "exit"
    )
    return resolved.select(*PART_KEY, posexplode(best_path)).select(
        "conv_id",
        expr(f"part * {group_size} + pos").alias("part"),
        "col.entry",
        "col.exit",
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def find_edits(signature: str, entry: int, exit_: int) -> tuple:
        path = find_min_cost_derivation(_build_steps(signature, costs), entry, exit_)
        audit = "".join(transition.audit for transition in path)
        return sum(transition.cost for transition in path), audit, list(messages(path))

    def build_message(edit: Column) -> Column:
        row = get("rows", edit["row"])
        role = coalesce(edit["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def zip_with_previous(
        field: str, func: Callable[[Column, Column], Column]
    ) -> Column:
        values = col("rows")[field]
        previous = F.slice(array_prepend(values, col("before")[field]), 1, size(values))
        return zip_with(previous, values, func)

    def gap_size(previous: Column, turn: Column) -> Column:
        return when(previous < turn, try_subtract(turn - 1, previous)).otherwise(0)

    def is_illegal(previous: Column, role: Column) -> Column:
        return ~concat(previous.substr(1, 1), role.substr(1, 1)).isin(
            *VALID_ROLE_TRANSITIONS
        )

    def count_matches(values: Column, target: str | bool) -> Column:
        return size(F.filter(values, lambda value: value == target)).cast("bigint")

    repair = _make_arrow_udf(find_edits, REPAIR_TYPE, often_equal=True)(
        _part_signature(), "entry", "exit"
    )
    gaps = aggregate(
        zip_with_previous("turn", gap_size), lit(0).cast("bigint"), try_add
    )
    return parts.withColumn("repair", repair).select(
        *PART_KEY,
        "n_parts",
        gaps.alias("gaps"),
        *(
            count_matches(col("rows.fault"), fault).alias(name)
            for name, fault in FAULTS.items()
        ),
        count_matches(zip_with_previous("role", is_illegal), True).alias("illegal"),
        "repair.cost",
        "repair.audit",
        transform("repair.messages", build_message).alias("messages"),
    )


def _with_fault(row: Column, is_duplicate: Column) -> Column:
    def classify_fault(last_char: Column) -> Column:
        fallback = when(last_char.isin(*SENTENCE_ENDS), SOUND).otherwise(TRUNCATED)
        return (
            when(last_char == "", BLANK)
            .when(is_duplicate, DUPLICATE)
            .otherwise(fallback)
        )

    last_char = right(rtrim(row["text"], lit(whitespace)), lit(1))
    return row.withField("fault", let(last_char, classify_fault))


def _part_signature() -> Column:
    """Encode each row's role initial and fault for the search, marking the last part's end."""
    row_codes = transform(
        "rows", lambda row: concat(rpad(row["role"], 1, " "), row["fault"])
    )
    is_last = col("part") == col("n_parts") - 1
    return concat_ws("", row_codes, when(is_last, END_MARKER))


def _build_steps(signature: str, costs: EditCosts) -> list[list[Transition]]:
    return [
        (
            get_end_transitions(costs)
            if "".join(row_code) == END_MARKER
            else list(get_row_transitions(*row_code, costs))
        )
        for row_code in batched(signature, 2)
    ]


def _make_arrow_udf(
    func: Callable, return_type: str, often_equal: bool = False
) -> Callable[..., Column]:
    """Wrap a row-level function as an Arrow UDF. Set ``often_equal`` to memoize calls per batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        row_fn = cache(func) if often_equal else func
        return pa.array(
            list(map(row_fn, *(column.to_pylist() for column in columns))), arrow_type
        )

    return process_batch
