"""Minimum-cost repair of conversations into an optional system turn followed by alternating user and assistant turns.

A dynamic programme tracks the lowest-cost audit (a string of edit codes) for each state of that grammar. Audits are
linked nodes with shared prefixes, so appending requires no copying. Cost ties are broken lexicographically; the first
differing position is found by binary lifting over rolling hashes.

To support conversations of any length, all turns are sorted and split into blocks, without their text. For each
conversation that may span a block boundary, the block reports the cost between every pair of states, and the same
algorithm runs over those reports to resolve the boundary states. Each block is then solved independently.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cmp_to_key, lru_cache
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.tables import ensure_checkpoint_dir

# Cost per edit code (Delete, Insert, Keep, Rerole), and the penalty for retaining a truncated turn.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATION_COST = 3
FAULTS = ["blank", "duplicate", "truncated"]
LEGAL_NEIGHBOURS = {("s", "u"), ("u", "a"), ("a", "u")}

# State machine: (state, role initial) -> next state, and the role an edit assigns to reach each state.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, FINISHED = range(5)
OPEN_STATES = range(FINISHED)
GRAMMAR = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
ROLE_LEADING_TO = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}

HASH_BASE, HASH_MODULUS = 1_000_003, 2**61 - 1
BLOCK_TURNS = 4096
# Short conversations have few distinct role and fault patterns, so each worker caches their edits within these limits.
REMEMBERED_PATTERNS = 2**14
MAX_REMEMBERED_TURNS = 32

# A transition is (source state, target state, cost, letter appended to the audit or None). A step is a set of
# transitions, of which a path takes exactly one.
Transition = tuple[int, int, int, str | None]
# The (role initial, fault) of each turn in a sequence. Edits depend on no other turn attributes.
TurnPattern = tuple[tuple[str, str | None], ...]
STAYING = [(state, state, 0, None) for state in OPEN_STATES]
INSERTIONS = [
    [
        *STAYING,
        *[
            (src, dst, COSTS["I"], "I")
            for (src, _), dst in GRAMMAR.items()
            if dst == target
        ],
    ]
    for target in ROLE_LEADING_TO
]
CLOSING = [
    *INSERTIONS,
    [(START, FINISHED, 0, None), (AFTER_ASSISTANT, FINISHED, 0, None)],
]

EDITS = pa.schema(
    {
        "place": pa.int64(),
        "step": pa.int32(),
        "edit": pa.string(),
        "new_role": pa.string(),
        "is_illegal": pa.bool_(),
    }
)


class Audit:
    """A string stored as its last letter and a link to its prefix. ``ancestors[k]`` is 2 ** k letters shorter."""

    __slots__ = ("ancestors", "hash", "length", "letter", "state")

    def __init__(self, state: int, parent: "Audit | None" = None, letter: str = ""):
        self.state = state
        self.letter = letter
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.hash = (parent.hash * HASH_BASE + ord(letter)) % HASH_MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def prefix(self, length: int) -> "Audit":
        """Return the node representing the first ``length`` letters."""
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def nodes(self) -> list["Audit"]:
        """Return one node per letter, in order."""
        node, path = self, []
        while node.length:
            path.append(node)
            node = node.ancestors[0]
        return path[::-1]


def compare_audits(left: Audit, right: Audit) -> int:
    """Compare audits lexicographically: negative if ``left`` sorts first, zero if equal, otherwise positive.

    Both must share a root from which no string has been built twice. Equal prefixes are then the same node, so a
    single identity check rules out a hash collision.
    """
    min_length = min(left.length, right.length)
    lhs = left.prefix(min_length)
    rhs = right.prefix(min_length)
    if lhs is rhs:
        return left.length - right.length
    for differs in (lambda a, b: a.hash != b.hash, lambda a, b: a is not b):
        for level in reversed(range(len(lhs.ancestors))):
            if level < len(lhs.ancestors) and differs(
                lhs.ancestors[level], rhs.ancestors[level]
            ):
                lhs = lhs.ancestors[level]
                rhs = rhs.ancestors[level]
        if lhs.ancestors[0] is rhs.ancestors[0]:
            break
    return ord(lhs.letter) - ord(rhs.letter)


def find_min_cost_audits(
    steps: Iterable[Sequence[Transition]], entry: int
) -> dict[int, tuple[int, Audit]]:
    """Return the minimum cost and its audit for each reachable end state, breaking ties lexicographically.

    Breaking ties on prefixes is safe: an audit that extends another over the same turns only adds insertions, so two
    audits of equal cost must differ at some letter, regardless of what follows.
    """
    best = {entry: (0, Audit(entry))}
    for transitions in steps:
        next_best = {}
        for src, dst, transition_cost, letter in transitions:
            if src not in best:
                continue
            cost, audit = best[src]
            cost = cost + transition_cost
            existing = next_best.get(dst)
            if existing is None or cost <= existing[0]:
                audit = audit if letter is None else Audit(dst, audit, letter)
                if (
                    existing is None
                    or cost < existing[0]
                    or compare_audits(audit, existing[1]) < 0
                ):
                    next_best[dst] = cost, audit
        best = next_best
    return best


@cache
def steps_for_turn(initial: str, fault: str | None) -> list[Sequence[Transition]]:
    """Return the steps for one turn: optional preceding insertions, then the possible edits of the turn itself."""
    transitions = [(state, state, COSTS["D"], "D") for state in OPEN_STATES]
    if fault in (None, "truncated"):
        penalty = TRUNCATION_COST if fault else 0
        for (src, expected), dst in GRAMMAR.items():
            if initial == expected or dst in ROLE_LEADING_TO:
                letter = "K" if initial == expected else "R"
                transitions.append((src, dst, COSTS[letter] + penalty, letter))
    return [*INSERTIONS, transitions]


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired turns of every conversation, each with its ``position`` and the edit that produced it."""
    edit_log = repair_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )
    return edit_log.filter(F.col("edit") != "D").select(
        "conv_id", "position", "role", "text", "edit"
    )


def repair_conversations(turns: DataFrame, block_size: int = BLOCK_TURNS) -> DataFrame:
    """Return the edit log that repairs each ``conv_id``. Filtering out deletions gives the repaired conversations.

    Turns are ordered by ``turn``, nulls first, with ties broken by ``role``, the first 32 characters of ``text`` and
    then a hash. A turn's ``fault`` is the first match of: ``blank`` (only ASCII whitespace), ``duplicate`` (same role
    and text as an earlier turn) and ``truncated`` (does not end in ., ! or ?). The first two force a deletion. Roles
    are matched on their first character. A null role or text is treated as a single space, and all rows with a null
    id form one conversation.

    The log has ``conv_id``, an ascending ``position``, ``turn`` (null if inserted), ``edit`` (the initial of Delete,
    Insert, Keep or Rerole), the resulting ``role``, ``text`` (empty if inserted, null if deleted), ``fault``,
    ``illegal`` (how many of the row's turns may not follow the preceding input turn) and ``cost``. Exact duplicates
    of a row are collapsed into one deletion, counted in ``copies``. Other columns are ignored, and empty input
    returns an empty result.
    """
    if not 1 <= block_size <= 2**24:
        raise ValueError("A block holds between one and 2 ** 24 turns.")
    ensure_checkpoint_dir(turns.sparkSession)
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long"),
        *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")],
    )
    rows = rows.withColumn(
        "content", F.unhex(F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256))
    )
    ordered = _order_turns(rows, block_size)
    blocks = ordered.select(
        "block", "place", "conv_id", F.substring("role", 1, 1).alias("initial"), "fault"
    )
    borders = (
        blocks.groupBy("block")
        .applyInArrow(report_borders, _build_report_schema(blocks))
        .groupBy("conv_id")
        .applyInArrow(
            settle_borders,
            "block long, place long, entry long, exit long, previous_initial string",
        )
    )
    edits = (
        blocks.groupBy("block")
        .cogroup(borders.groupBy("block"))
        .applyInArrow(
            edit_block,
            "place long, step int, edit string, new_role string, is_illegal boolean",
        )
    )

    edit = F.col("edit")
    is_inserted = F.col("edit") == "I"
    is_repeat = F.col("is_repeat")
    has_repeats = ~is_inserted & (F.col("copies") > 1)
    fault = F.when(is_repeat & ~F.col("fault").eqNullSafe("blank"), "duplicate").when(
        ~is_inserted, F.col("fault")
    )
    cost = F.create_map(*map(F.lit, chain(*COSTS.items())))[edit] * F.col("copies")
    penalty = F.when(
        (edit != "D") & (F.col("fault") == "truncated"), TRUNCATION_COST
    ).otherwise(0)
    edit_log = (
        edits.join(ordered, "place")
        .withColumn(
            "is_repeat",
            F.explode(
                F.when(has_repeats, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .select(
            "conv_id",
            (F.col("place") * 16 + F.col("step") * 2 + is_repeat.cast("long")).alias(
                "position"
            ),
            F.when(~is_inserted, F.col("turn")).alias("turn"),
            F.when(is_repeat, "D").otherwise(edit).alias("edit"),
            F.coalesce(F.when(~is_repeat, F.col("new_role")), "role").alias("role"),
            fault.alias("fault"),
            F.when(is_repeat, F.col("copies") - 1).otherwise(1).alias("copies"),
            F.when(is_repeat, F.col("copies") - 1)
            .otherwise(F.col("is_illegal").cast("long"))
            .alias("illegal"),
            "content",
        )
        .withColumn("cost", cost + penalty)
        .checkpoint()
    )
    # Retained turns have distinct content hashes, so this single shuffle of the text has no hot key.
    texts = rows.select("content", "text").dropDuplicates(["content"])
    retained = edit_log.filter(edit.isin("K", "R")).join(texts, "content")
    deleted_or_inserted = edit_log.filter(edit.isin("D", "I")).withColumn(
        "text", F.when(is_inserted, "")
    )
    columns = [
        "conv_id",
        "position",
        "turn",
        "edit",
        "role",
        "text",
        "fault",
        "copies",
        "illegal",
        "cost",
    ]
    return retained.unionByName(deleted_or_inserted).select(columns)


def _order_turns(turns: DataFrame, block_size: int) -> DataFrame:
    """Deduplicate turns and drop their text, adding ``copies``, ``fault``, an ascending ``place`` and its ``block``."""
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    text_fault = F.when(last_char == "", "blank").when(
        ~last_char.isin(".", "!", "?"), "truncated"
    )
    sort_keys = ["conv_id", "turn", "role", "opening", "content"]
    # monotonically_increasing_id is non-deterministic, so checkpoint to keep the ids stable.
    indexed = (
        turns.withColumns({"opening": F.substring("text", 1, 32), "flaw": text_fault})
        .groupBy(*sort_keys, "flaw")
        .agg(F.count("*").alias("copies"))
        .orderBy(sort_keys)
        .select(
            "conv_id",
            "turn",
            "role",
            "content",
            "flaw",
            "copies",
            F.monotonically_increasing_id().alias("place"),
        )
        .checkpoint()
    )
    first_seen = (
        indexed.groupBy("content")
        .agg(F.min("place").alias("place"))
        .select("place", F.lit(True).alias("is_first"))
    )
    is_duplicate = F.col("is_first").isNull() & ~F.col("flaw").eqNullSafe("blank")
    return (
        indexed.join(first_seen, "place", "left")
        .withColumn("fault", F.when(is_duplicate, "duplicate").otherwise(F.col("flaw")))
        .withColumn("block", F.col("place") - F.col("place") % block_size)
        .drop("flaw", "is_first")
        .checkpoint()
    )


def _build_report_schema(blocks: DataFrame) -> str:
    return f"""
        conv_id {blocks.schema["conv_id"].dataType.simpleString()}, block long, place long, last_initial string,
        moves array<array<long>>
    """


def _split_by_conversation(block: pa.Table) -> list[tuple[int, TurnPattern]]:
    """Return the start row and turn pattern of each conversation in a sorted block."""
    turns = tuple(zip(block["initial"].to_pylist(), block["fault"].to_pylist()))
    lengths = [len(list(rows)) for _, rows in groupby(block["conv_id"].to_pylist())]
    return [
        (start, turns[start:stop])
        for start, stop in pairwise(accumulate(lengths, initial=0))
    ]


def _build_steps(turns: TurnPattern) -> list[Sequence[Transition]]:
    return [step for turn in turns for step in steps_for_turn(*turn)]


def report_borders(block: pa.Table) -> pa.Table:
    """Report the transitions of a block's first and last conversations as (entry, exit, cost, audit rank per entry)."""
    block = block.sort_by("place")
    conversations = _split_by_conversation(block)
    reports = []
    for start, turns in [conversations[0], *conversations[1:][-1:]]:
        transitions = []
        for entry in OPEN_STATES:
            exits = find_min_cost_audits(_build_steps(turns), entry)
            ranked_states = sorted(
                exits,
                key=cmp_to_key(lambda a, b: compare_audits(exits[a][1], exits[b][1])),
            )
            transitions += [
                [entry, state, exits[state][0], rank]
                for rank, state in enumerate(ranked_states)
            ]
        reports.append(
            {
                **block.slice(start, 1).to_pylist()[0],
                "last_initial": turns[-1][0],
                "moves": transitions,
            }
        )
    fields = [block.field(name) for name in ("conv_id", "block", "place")]
    schema = pa.schema(
        [
            *fields,
            ("last_initial", pa.string()),
            ("moves", pa.list_(pa.list_(pa.int64()))),
        ]
    )
    return pa.Table.from_pylist(reports, schema)


def settle_borders(reports: pa.Table) -> pa.Table:
    """Resolve a conversation's entry and exit states for each of its blocks, breaking ties by audit rank."""
    reports = reports.sort_by("place")
    steps = [
        [(*t[:3], str(t[3])) for t in transitions]
        for transitions in reports["moves"].to_pylist()
    ]
    _, audit = find_min_cost_audits([*steps, *CLOSING], START)[FINISHED]
    boundary_states = [node.state for node in audit.nodes()[: len(steps) - 1]]
    return pa.table(
        {
            "block": reports["block"],
            "place": reports["place"],
            "entry": [START, *boundary_states],
            "exit": [*boundary_states, FINISHED],
            "previous_initial": pa.array(
                [None, *reports["last_initial"].to_pylist()[:-1]], pa.string()
            ),
        }
    )


def edit_turns(
    turns: TurnPattern, entry: int, exit_state: int, previous: str | None
) -> tuple[tuple, ...]:
    """Return the minimum-cost edits between two states as ``EDITS`` rows, with the turn index as ``place``."""
    steps = _build_steps(turns) + (CLOSING if exit_state == FINISHED else [])
    edits, index, step = [], 0, 0
    for node in find_min_cost_audits(steps, entry)[exit_state][1].nodes():
        initial, is_illegal = turns[index][0], False
        if node.letter != "I":
            is_illegal = (
                previous is not None and (previous, initial) not in LEGAL_NEIGHBOURS
            )
            previous = initial
        new_role = ROLE_LEADING_TO[node.state] if node.letter in "IR" else None
        edits.append((index, step, node.letter, new_role, is_illegal))
        index, step = (
            (index + 1, 0)
            if node.letter != "I" and index + 1 < len(turns)
            else (index, step + 1)
        )
    return tuple(edits)


@lru_cache(REMEMBERED_PATTERNS)
def remembered_edits(
    turns: TurnPattern, entry: int, exit_state: int, previous: str | None
) -> tuple[tuple, ...]:
    """Cache `edit_turns` so that conversations with the same pattern are solved only once."""
    return edit_turns(turns, entry, exit_state, previous)


def edit_block(block: pa.Table, borders: pa.Table) -> pa.Table:
    """Compute a block's edits. An insertion takes the ``place`` of the next turn, or the last turn if none follows."""
    boundaries = {
        row["place"]: (row["entry"], row["exit"], row["previous_initial"])
        for row in borders.to_pylist()
    }
    block = block.sort_by("place")
    places, edits = block["place"].to_pylist(), []
    for start, turns in _split_by_conversation(block):
        solve = remembered_edits if len(turns) <= MAX_REMEMBERED_TURNS else edit_turns
        boundary = boundaries.get(places[start], (START, FINISHED, None))
        edits += [
            (places[start + index], *edit) for index, *edit in solve(turns, *boundary)
        ]
    return pa.table(list(zip(*edits)), schema=EDITS)


def summarize_repairs(edit_log: DataFrame) -> DataFrame:
    """Aggregate an edit log to one row per conversation: fault counts, repair ``cost``, ``audit`` and result hash.

    ``gaps`` counts the missing turn numbers between the minimum and maximum. ``repaired_sha256`` hashes the
    newline-joined ``role:text`` of the repaired turns. SHA-256 does not support partial aggregation, so each
    conversation is streamed through it in order, with only its audit held in memory.
    """
    counts = {
        fault: F.sum(F.when(F.col("fault") == fault, F.col("copies")).otherwise(0))
        for fault in FAULTS
    }
    counts |= {"illegal": F.sum("illegal"), "cost": F.sum("cost")}
    span = F.max("turn").cast("decimal(20)") - F.min("turn") + 1
    keyed = edit_log.withColumn("conversation", F.struct("conv_id"))
    totals = keyed.groupBy("conversation").agg(
        F.coalesce(span - F.count_distinct("turn"), F.lit(0))
        .try_cast("long")
        .alias("gaps"),
        *[count.alias(name) for name, count in counts.items()],
    )

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches := iter(batches), None)
        if first is None:
            return
        schema = pa.schema(
            [
                first.field("conversation"),
                ("audit", pa.string()),
                ("repaired_sha256", pa.string()),
            ]
        )
        columns = ["conversation.conv_id", "edit", "copies", "line"]
        buffer = []
        tables = (
            pa.table(batch).flatten().select(columns).to_pydict()
            for batch in chain([first], batches)
        )
        for conv_id, edits in groupby(
            (row for table in tables for row in zip(*table.values())), itemgetter(0)
        ):
            audit = bytearray()
            digest = hashlib.sha256()
            separator = b""
            for _, edit, copies, line in edits:
                audit += edit.encode() * copies
                if line is not None:
                    digest.update(separator + line)
                    separator = b"\n"
            buffer.append(
                dict(
                    zip(
                        schema.names,
                        ({"conv_id": conv_id}, audit.decode(), digest.hexdigest()),
                    )
                )
            )
            if len(buffer) == BLOCK_TURNS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, schema)

    line = F.concat("role", F.lit(":"), "text").cast("binary")
    key_type = keyed.schema["conversation"].dataType.simpleString()
    digests = (
        keyed.select("conversation", "position", "edit", "copies", line.alias("line"))
        .repartition("conversation")
        .sortWithinPartitions("position")
        .mapInArrow(
            compute_digests,
            f"conversation {key_type}, audit string, repaired_sha256 string",
        )
    )
    return (
        totals.join(digests, "conversation")
        .select("conversation.conv_id", "*")
        .drop("conversation")
    )
