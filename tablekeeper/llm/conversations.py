"""Repair conversation structure using minimum-cost edits.

Spark sorts the turns and detects their faults. The edit search only needs a conversation's signature (its role
initials and fault codes) and runs once per distinct signature in a batch. Spark then applies the edits to the turns.

Long conversations are split into parts so that no task has to hold one in memory. Each part is searched for the best
route between every pair of grammar states, the routes are merged in a tree reduction, and the boundary states on the
best overall route are propagated back to the parts. The edits are identical to those of a single search over the whole
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    left,
    lit,
    posexplode,
    regexp_count,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tablekeeper.functions.columns import let
from tablekeeper.llm.edit_search import (
    ASSISTANT,
    BLANK,
    DUPLICATE,
    END,
    SOUND,
    START,
    TRUNCATED,
    USER,
    EditCosts,
    EditSearch,
)
from tablekeeper.llm.frames import evaluate_once
from tablekeeper.operators.ranking import assign_ids
from tablekeeper.operators.skew import salted_join
from tablekeeper.session import materialize, get_shuffle_partitions

TURNS_PER_PART = 64
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_PARTS_PER_CHAIN = 256
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_VALID_ROLE_PAIRS = ("su", "ua", "au")
# Wrapping the id in a struct makes joins null-safe. The hash comes first because a salted join needs a scalar first key.
_CONVERSATION_KEY = ["conv_hash", "conv"]
_ROUTES_SCHEMA = (
    "array<struct<entry: int, exit: int, cost: bigint, rank: int, via: array<int>>>"
)
_PLAN_SCHEMA = (
    "struct<audit: string, cost: bigint, kept: array<struct<place: int, role: string>>>"
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Repair each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and return its ``messages``.

    After repair, the role initials match ``(s?(ua)+)?``. Each turn is assigned the first fault that applies: ``blank``
    (only ASCII whitespace), ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (does not end in
    ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted. ``audit`` encodes the minimum-cost edit
    sequence with one letter per edit: Delete, Insert an empty turn, Keep, Rerole. Ties are broken by ASCII order.

    The output has one row per ``part_turns`` input turns, with a zero-based ``part`` index and the total number of
    ``parts``. Each row has ``conv_id``, ``messages`` (``turn``, which is null if inserted, ``role`` and ``text``), the
    ``audit`` and its ``cost``, a count for each fault, the number of ``illegal`` adjacent role pairs and the number of
    ``gaps`` (skipped turn numbers).

    Turns are ordered by number, nulls first, then by role and text, so a repeated row is a duplicate. Null text is
    blank, a null or empty role must be replaced, and null ids form a single conversation. Texts are never split or
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= part_turns <= 256:
        raise ValueError("a part must have from 1 to 256 turns")
    turns = turns.select(
        xxhash64("conv_id").alias("conv_hash"),
        struct("conv_id").alias("conv"),
        col("turn").cast("bigint").alias("turn"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    long_convs = materialize(
        turns.groupBy(*_CONVERSATION_KEY).count().filter(col("count") > part_turns)
    )
    max_turns = long_convs.agg(F.max("count")).first()[0]
    if not max_turns:
        return _repair_parts(_group_short_conversations(turns), costs)
    parts = _split_long_conversations(
        salted_join(turns, long_convs, _CONVERSATION_KEY, "left_semi"), part_turns
    )
    parts = parts.join(
        _compute_boundary_states(parts, (max_turns - 1) // part_turns + 1, costs),
        ["conv", "part"],
    )
    return _repair_parts(
        _group_short_conversations(
            salted_join(turns, long_convs, _CONVERSATION_KEY, "left_anti")
        ),
        costs,
    ).unionByName(_repair_parts(parts, costs))


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode the output of :func:`repair_conversations` to one row per turn: ``conv_id``, ``turn``, ``role``, ``text``.

    Turns are renumbered consecutively from 0. ``source_turn`` is the original number, and ``inserted`` flags the empty
    turns added by the repair, which should be masked during training. Conversations with no remaining turns produce no
    rows. Long conversations are numbered with a range-partitioned sort, so no task has to hold one in memory.
    """
    key_cols = xxhash64("conv_id").alias("conv_hash"), struct("conv_id").alias("conv")
    parts = materialize(repaired.select(*key_cols, "part", "parts", "messages"))
    messages = parts.select(
        *_CONVERSATION_KEY,
        "part",
        "parts",
        posexplode("messages").alias("turn", "message"),
    )
    multi_part = assign_ids(
        messages.filter("parts > 1"), [*_CONVERSATION_KEY, "part", "turn"], "number"
    ).rows
    multi_part = salted_join(
        multi_part,
        materialize(
            multi_part.groupBy(*_CONVERSATION_KEY).agg(F.min("number").alias("first"))
        ),
        _CONVERSATION_KEY,
    )
    multi_part = multi_part.selectExpr("conv", "number - first AS turn", "message")
    return multi_part.union(
        messages.filter("parts = 1").select(*multi_part.columns)
    ).selectExpr(
        *("conv.conv_id", "turn", "message.role", "message.text"),
        "message.turn AS source_turn",
        "message.text = '' AS inserted",
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Summarize :func:`repair_conversations` output per ``conv_id``: counts, ``audit`` and ``repaired_sha256``.

    The digest is computed over the ``role:text`` lines. SHA-256 cannot be parallelized, so the parts of a long
    conversation are streamed in order through one task, which buffers only the audit. ``gaps`` is null if it overflows
    a bigint.
    """
    lines = transform(
        "messages", lambda message: concat(message["role"], lit(":"), message["text"])
    )
    parts = repaired.withColumn("transcript", array_join(lines, "\n").cast("binary"))
    single_part = parts.filter("parts = 1").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("transcript", 256).alias("digest")
    )
    schema = single_part.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_summarize_parts(conv_parts)}], arrow_schema
            )

    multi_part = (
        parts.filter("parts > 1")
        .drop("messages")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.unionByName(
        multi_part.mapInArrow(summarize_partition, schema)
    ).withColumnRenamed("digest", "repaired_sha256")


def _summarize_parts(parts: Iterator[dict]) -> dict:
    counts, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        counts = {
            name: count + (2**63 if part[name] is None else part[name])
            for name, count in counts.items()
        }
        audits.append(part["audit"])
        if part["transcript"]:
            digest.update(separator + part["transcript"])
            separator = b"\n"
    counts = {name: count if count < 2**63 else None for name, count in counts.items()}
    return {**counts, "audit": "".join(audits), "digest": digest.hexdigest()}


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    """Group the turns of each short conversation into a single part."""

    def flag_duplicates(sorted_turns: Column) -> Column:
        def with_seen_flag(turn: Column, index: Column) -> Column:
            def is_earlier_duplicate(other: Column, other_index: Column) -> Column:
                return (
                    (other_index < index)
                    & (other["role"] == turn["role"])
                    & (other["text"] == turn["text"])
                )

            return turn.withField(
                "seen", size(F.filter(sorted_turns, is_earlier_duplicate)) > 0
            )

        return transform(sorted_turns, with_seen_flag)

    collected_turns = sort_array(collect_list(struct("turn", "role", "text")))
    parts = turns.groupBy("conv").agg(collected_turns.alias("turns"))
    parts = parts.withColumn("turns", evaluate_once(flag_duplicates(col("turns"))))
    null_previous = "CAST(NULL AS struct<turn: bigint, role: string>) AS previous"
    return _with_turn_signatures(
        parts.selectExpr(
            "*",
            "0L AS part",
            "1L AS parts",
            null_previous,
            f"{START} AS entry",
            f"{END} AS exit",
        )
    )


def _split_long_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split long conversations into parts, each carrying the number and role of the ``previous`` turn."""
    # The input partition id breaks ties between duplicate rows, so the sort can spread them across partitions.
    turns = materialize(turns.withColumn("reader", spark_partition_id()))
    turns = assign_ids(
        turns, [*_CONVERSATION_KEY, "turn", "role", "text", "reader"], "number"
    ).rows
    id_ranges = turns.groupBy(*_CONVERSATION_KEY).agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    first_occurrences = turns.groupBy("conv", "role", sha2("text", 256)).agg(
        F.min("number").alias("number")
    )
    turns = turns.join(
        first_occurrences.selectExpr("number", "false AS seen"), "number", "left"
    ).fillna(True, "seen")
    turns = salted_join(turns, materialize(id_ranges), _CONVERSATION_KEY).selectExpr(
        "*",
        f"(number - first) DIV {part_turns} AS part",
        f"(last - first) DIV {part_turns} + 1 AS parts",
    )
    boundary_turns = turns.filter(f"(number - first + 1) % {part_turns} = 0")
    boundary_turns = boundary_turns.selectExpr(
        "conv", "part + 1 AS part", "struct(turn, role) AS previous"
    )
    collected_turns = sort_array(collect_list(struct("turn", "role", "text", "seen")))
    parts = turns.groupBy("conv", "part").agg(
        F.max("parts").alias("parts"), collected_turns.alias("turns")
    )
    return materialize(
        _with_turn_signatures(parts.join(boundary_turns, ["conv", "part"], "left"))
    )


def _role_initial(role: Column) -> Column:
    return let(
        left(role, lit(1)),
        lambda letter: when(letter.isin("s", "u", "a"), letter).otherwise("x"),
    )


def _with_turn_signatures(parts: DataFrame) -> DataFrame:
    """Add the ``initials`` and ``faults`` string columns, with one character per turn."""

    def get_fault_code(turn: Column) -> Column:
        def classify(last_char: Column) -> Column:
            fault_code = when(last_char == "", BLANK).when(turn["seen"], DUPLICATE)
            return fault_code.when(~last_char.isin(".", "!", "?"), TRUNCATED).otherwise(
                SOUND
            )

        return let(right(rtrim(turn["text"], lit(" \t\n\v\f\r")), lit(1)), classify)

    encoders = {
        "initials": lambda turn: _role_initial(turn["role"]),
        "faults": get_fault_code,
    }
    signature = struct(
        *(
            array_join(transform("turns", encoder), "").alias(name)
            for name, encoder in encoders.items()
        )
    )
    return parts.select("*", inline(array(signature)))


def _apply_memoized(func: Callable, kind: str, *cols: Column | str) -> Column:
    """Apply ``func`` to the string values of ``cols``, calling it once per distinct combination in a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(kind))

    @arrow_udf(kind)
    def apply_to_batch(keys: pa.Array) -> pa.Array:
        keys = keys.dictionary_encode()
        return pa.array(
            [func(*key.split()) for key in keys.dictionary.to_pylist()], arrow_type
        ).take(keys.indices)

    return apply_to_batch(concat_ws(" ", *cols))


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def plan_edits(
        initials: str, faults: str, entry_state: str, exit_state: str
    ) -> dict:
        edits = EditSearch(initials, faults, int(exit_state), costs).cheapest(
            int(entry_state)
        )
        output_turns = []
        index = 0
        for edit in edits:
            if edit.initial != "D":
                role = None if edit.initial == "K" else _ROLES[edit.state]
                output_turns.append(
                    {"place": None if edit.initial == "I" else index, "role": role}
                )
            index += edit.initial != "I"
        audit = "".join(edit.initial for edit in edits)
        cost = sum(edit.cost for edit in edits)
        return {"audit": audit, "cost": cost, "kept": output_turns}

    def build_message(output_turn: Column) -> Column:
        turn = get("turns", output_turn["place"])
        role = coalesce(output_turn["role"], turn["role"])
        text = coalesce(turn["text"], lit(""))
        return struct(
            turn["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    def is_illegal_transition(turn: Column, index: Column) -> Column:
        prev_role = coalesce(get("turns", index - 1)["role"], col("previous.role"))
        return prev_role.isNotNull() & ~concat(
            _role_initial(prev_role), _role_initial(turn["role"])
        ).isin(*_VALID_ROLE_PAIRS)

    def count_gaps(turn_numbers: Column) -> Column:
        expected_count = (
            array_max(turn_numbers).cast("decimal(20)") - array_min(turn_numbers) + 1
        )
        return when(size(turn_numbers) == 0, 0).otherwise(
            (expected_count - size(turn_numbers)).try_cast("bigint")
        )

    turn_numbers = array_distinct(
        array_compact(array_append("turns.turn", col("previous.turn")))
    )
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return parts.withColumn(
        "plan",
        _apply_memoized(
            plan_edits, _PLAN_SCHEMA, "initials", "faults", "entry", "exit"
        ),
    ).select(
        *("conv.conv_id", "part", "parts"),
        transform("plan.kept", build_message).alias("messages"),
        let(turn_numbers, count_gaps).alias("gaps"),
        *(
            regexp_count("faults", lit(code)).cast("bigint").alias(name)
            for name, code in fault_codes.items()
        ),
        size(F.filter("turns", is_illegal_transition)).cast("bigint").alias("illegal"),
        *("plan.cost", "plan.audit"),
    )


def _compute_boundary_states(
    parts: DataFrame, max_parts: int, costs: EditCosts
) -> DataFrame:
    """Compute the ``entry`` and ``exit`` states of each ``part`` under the optimal edits for its whole conversation."""

    def find_routes(initials: str, faults: str, has_next_part: str) -> list[dict]:
        routes = {}
        for exit_state in range(END) if int(has_next_part) else [END]:
            search = EditSearch(initials, faults, exit_state, costs)
            for entry_state in range(END):
                if (edits := search.cheapest(entry_state)) is not None:
                    routes[entry_state, exit_state] = (
                        sum(edit.cost for edit in edits),
                        [edit.initial for edit in edits],
                        [],
                    )
        return _rank_routes(routes)

    arrow_type = to_arrow_type(DataType.fromDDL(_ROUTES_SCHEMA))

    @arrow_udf(_ROUTES_SCHEMA)
    def chain_routes_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_chain_routes(routes_by_part.as_py()) for routes_by_part in batch],
            arrow_type,
        )

    # Signatures are small but expensive to search, so repartition explicitly to stop AQE from coalescing partitions.
    signatures = parts.drop("turns").repartition(
        get_shuffle_partitions(parts.sparkSession), "conv", "part"
    )
    routes_col = _apply_memoized(
        find_routes,
        _ROUTES_SCHEMA,
        "initials",
        "faults",
        expr("least(parts - part - 1, 1)"),
    )
    levels = [signatures.select("conv", "part", routes_col.alias("routes"))]
    while max_parts > _PARTS_PER_CHAIN ** (len(levels) - 1):
        links = sort_array(collect_list(struct("part", "routes"))).alias("links")
        chains = (
            levels[-1]
            .groupBy("conv", expr(f"part DIV {_PARTS_PER_CHAIN} AS chain"))
            .agg(links)
        )
        levels.append(
            materialize(
                chains.select("conv", "chain", chain_routes_udf("links.routes")).toDF(
                    *levels[0].columns
                )
            )
        )

    states = levels[-1].selectExpr(
        "conv", "part", f"{START} AS entry", f"{END} AS exit"
    )
    for level in reversed(levels[1:]):
        selected_routes = level.select("conv", "part", inline("routes")).join(
            states, ["conv", "part", "entry", "exit"]
        )
        states = selected_routes.selectExpr(
            "conv",
            "part",
            "via",
            "posexplode(slice(via, 2, size(via))) AS (link, exit)",
        )
        states = states.selectExpr(
            "conv",
            f"part * {_PARTS_PER_CHAIN} + link AS part",
            "via[link] AS entry",
            "exit",
        )
    return states


def _rank_routes(routes: dict[tuple[int, int], tuple]) -> list[dict]:
    """Convert ``{(entry, exit): (cost, sort_key, via)}`` to route records, replacing the sort key with its ``rank``."""
    sorted_routes = sorted(routes.items(), key=lambda item: item[1][1])
    return [
        {
            "entry": entry_state,
            "exit": exit_state,
            "cost": cost,
            "rank": rank,
            "via": via,
        }
        for rank, ((entry_state, exit_state), (cost, _, via)) in enumerate(
            sorted_routes
        )
    ]


def _chain_routes(routes_by_part: list[list]) -> list[dict]:
    """Combine the routes of consecutive parts, keeping the best for each pair of entry and exit states.

    Within a part, no route is a prefix of another with the same entry state, so comparing the per-part ranks is
    equivalent to comparing the full audits.
    """
    best = {(state, state): (0, [], [state]) for state in range(END)}
    for routes in routes_by_part:
        extended = {}
        for ((entry_state, state), (cost, ranks, via)), route in product(
            best.items(), routes
        ):
            if route["entry"] == state:
                candidate = (
                    cost + route["cost"],
                    [*ranks, route["rank"]],
                    [*via, route["exit"]],
                )
                extended[entry_state, route["exit"]] = min(
                    candidate, extended.get((entry_state, route["exit"]), candidate)
                )
        best = extended
    return _rank_routes(best)
