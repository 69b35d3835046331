"""Repair the structure of conversations at the least cost.

A good conversation may open with a system turn, and then user and assistant take turns until an assistant ends
it. A Viterbi search finds the cheapest edits. Long conversations are cut into stretches that are searched at the
same time: each starts from guessed costs at its end, and passes over the stretches correct the guesses until they
differ from the true costs by a constant only, which changes no decision. The costs, now known from the end
backwards, then lead to the cheapest edits that come first in alphabetical order.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.storage import stored

#: Rows of one stretch, as a power of two.
STRETCH_BITS = 16
#: Rows that a task hands over at once, where one stretch makes many.
ROWS_AT_ONCE = 20_000
WHITE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: What was said last: nothing yet, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Who speaks when a turn is inserted or gets a new role.
SPEAKS = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
LEGAL = {"su", "ua", "au"}
Costs = tuple[int, int, int, int]


def with_inserts(costs: list[int]) -> Costs:
    """Least costs from each state if turns may also be inserted first."""
    user, assistant = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return min(costs[NOTHING], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant


#: Costs at the end of a conversation, which may be empty or end with an assistant.
AT_END = with_inserts([0, 10**9, 10**9, 0])


def edits(initial: str, fault: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of one row, each with its cost and the state after it, in alphabetical order."""
    yield "D", DELETE, state
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if (initial, state) in KEPT:
            yield "K", extra, KEPT[initial, state]
        yield "R", REROLE + extra, SPEAKS[state]


def costs_before(initials: str, faults: str, end: Costs) -> list[Costs]:
    """The least cost from every row on, for each state, and ``end`` after the last row."""
    found = [end]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        after = found[-1]
        found.append(with_inserts([min(cost + after[to] for _, cost, to in edits(initial, fault, state)) for state in range(4)]))
    return found[::-1]


def parallel(a: Costs, b: Costs) -> bool:
    """Whether two cost vectors differ by a constant only."""
    return len({x - y for x, y in zip(a, b)}) == 1


def corrected(initials: str, faults: str, guessed: Costs, end: Costs, start: Costs) -> Costs:
    """Costs at the start of a stretch for a new ``end``: go backwards until they run parallel to those of the guess."""
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if parallel(guessed, end):
            return tuple(x + end[0] - guessed[0] for x in start)
        guessed, end = (costs_before(initial, fault, x)[0] for x in (guessed, end))
    return end


def trace(initials: str, faults: str, end: Costs, state: int, last: bool) -> tuple[str, str, int]:
    """The cheapest edits of a stretch, the alphabetically first of equals; who speaks after each; and the final state."""
    return (short_search if len(initials) < 32 else search)(initials, faults, end, state, last)


def search(initials: str, faults: str, end: Costs, state: int, last: bool) -> tuple[str, str, int]:
    costs, letters, speakers, row = costs_before(initials, faults, end), [], [], 0
    while row < len(initials) or (last and costs[row][state]):
        here = costs[row][state]
        options = [(letter, cost + costs[row + 1][to], to) for letter, cost, to in edits(initials[row], faults[row], state)] if row < len(initials) else []
        options.append(("I", INSERT + costs[row][SPEAKS[state]], SPEAKS[state]))
        letter, _, state = min(o for o in options if o[1] == here)
        letters.append(letter)
        speakers.append(str(state))
        row += letter != "I"
    return "".join(letters), "".join(speakers), state


#: Short conversations have few shapes, so their searches are remembered.
short_search = functools.lru_cache(maxsize=1 << 14)(search)


def find_faults(turns: DataFrame) -> DataFrame:
    """All rows in order, with their place: conv_id, turn, role, text, place, initial and fault (b, d, t or -), stored."""
    key = ["conv_id", "turn", "role", "digest"]
    ordered = (turns.withColumn("digest", F.md5("text")).repartitionByRange(*key).sortWithinPartitions(*key)
               .withColumn("place", F.monotonically_increasing_id()))
    placed = stored(ordered, "turns")
    # joined by place, so that a text repeated in very many rows does not gather in one task
    first = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    ending = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = (F.when(ending == "", "b").when(F.col("first").isNull(), "d")
             .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-"))
    initial = F.left("role", F.lit(1))
    return stored(placed.join(first, "place", "left").select(
        "conv_id", "turn", "role", "text", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        fault.alias("fault")), "turn-faults")


def stretches(rows: DataFrame) -> DataFrame:
    """Neighbouring rows of a conversation as one short row: conv_id, stretch, first place, initials, faults, before, last."""
    order = Window.partitionBy("conv_id").orderBy("stretch")
    return (rows.withColumn("stretch", F.shiftright("place", STRETCH_BITS)).groupBy("conv_id", "stretch")
            .agg(F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("r"))
            .select("conv_id", "stretch", "place", F.array_join("r.initial", "").alias("initials"), F.array_join("r.fault", "").alias("faults"))
            .withColumn("before", F.coalesce(F.right(F.lag("initials").over(order), F.lit(1)), F.lit("")))
            .withColumn("last", F.lead("stretch").over(order).isNull()))


def settle_costs(parts: DataFrame) -> DataFrame:
    """Add ``end``, costs after each stretch that are true up to a constant, and ``start``, those before it."""

    def guess(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(end=[AT_END] * len(batch), start=[costs_before(i, f, AT_END)[0] for i, f in zip(batch["initials"], batch["faults"])])

    def correct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for initials, faults, end, start, true_end in zip(*(batch[c] for c in ("initials", "faults", "end", "start", "next"))):
                end, start, true_end = (tuple(int(v) for v in x) for x in (end, start, true_end))
                rows.append((end, start) if parallel(end, true_end) else (true_end, corrected(initials, faults, end, true_end, start)))
            yield batch.drop(columns="next").assign(end=[r[0] for r in rows], start=[r[1] for r in rows])

    schema = f"{', '.join(f'{n} {t}' for n, t in parts.dtypes)}, end array<long>, start array<long>"
    costs = stored(parts.mapInPandas(guess, schema), "stretch-costs")
    if costs.where("not last").isEmpty():
        return costs
    following = F.coalesce(F.lead("start").over(Window.partitionBy("conv_id").orderBy("stretch")), F.col("end"))
    while True:
        checked = costs.withColumn("next", following)
        # each vector is compared after taking away its first cost
        shape = lambda c: F.transform(c, lambda x: x - F.get(F.col(c), 0))
        if checked.where(shape("next") != shape("end")).isEmpty():
            return costs
        costs = stored(checked.mapInPandas(correct, schema), "stretch-costs")


def stretch_edits(costs: DataFrame) -> DataFrame:
    """The edits of every stretch: conv_id, stretch, place, letters, speakers."""

    def exits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["conv_id", "stretch"]].assign(exits=[
                [trace(i, f, tuple(map(int, e)), state, bool(z))[2] for state in range(4)]
                for i, f, e, z in zip(batch["initials"], batch["faults"], batch["end"], batch["last"])])

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for conv_id, steps in zip(batch["conv_id"], batch["steps"]):
                state, rows = NOTHING, []
                for step in steps:
                    rows.append((conv_id, step["stretch"], state))
                    state = int(step["exits"][state])
                yield pd.DataFrame(rows, columns=["conv_id", "stretch", "state"])

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [trace(i, f, tuple(map(int, e)), int(s), bool(z))
                     for i, f, e, s, z in zip(*(batch[c] for c in ("initials", "faults", "end", "state", "last")))]
            yield batch[["conv_id", "stretch", "place"]].assign(letters=[x[0] for x in found], speakers=[x[1] for x in found])

    kind = dict(costs.dtypes)["conv_id"]
    cut = costs.join(costs.where("not last").select("conv_id").distinct(), "conv_id", "left_semi")
    entered = (cut.mapInPandas(exits, f"conv_id {kind}, stretch long, exits array<int>").groupBy("conv_id")
               .agg(F.array_sort(F.collect_list(F.struct("stretch", "exits"))).alias("steps"))
               .mapInPandas(enter, f"conv_id {kind}, stretch long, state int"))
    return (costs.join(entered, ["conv_id", "stretch"], "left").fillna(NOTHING, ["state"])
            .mapInPandas(follow, f"conv_id {kind}, stretch long, place long, letters string, speakers string"))


def repaired_rows(rows: DataFrame, found: DataFrame) -> DataFrame:
    """One row per edit, in order of place and step: conv_id, place, step, edit, turn, role, text; deleted rows keep no text."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            steps = []
            for conv_id, place, letters, speakers in batch[["conv_id", "place", "letters", "speakers"]].itertuples(index=False):
                for step, (letter, speaker) in enumerate(zip(letters, speakers)):
                    steps.append((conv_id, place, step, letter, NAMES.get(int(speaker))))
                    place += letter != "I"
                if len(steps) > ROWS_AT_ONCE:
                    yield pd.DataFrame(steps, columns=columns)
                    steps = []
            yield pd.DataFrame(steps, columns=columns)

    columns = ["conv_id", "place", "step", "edit", "speaker"]

    kind = dict(rows.dtypes)["conv_id"]
    steps = found.mapInPandas(spread, f"conv_id {kind}, place long, step int, edit string, speaker string")
    own = rows.select(F.col("place").alias("own"), "turn", "role", "text")
    edit = F.col("edit")
    return steps.join(own, (F.col("own") == F.col("place")) & (edit != "I"), "left").select(
        "conv_id", "place", "step", "edit", "turn", F.when(edit == "K", F.col("role")).when(edit != "D", F.col("speaker")).alias("role"),
        F.when(edit == "I", "").when(edit != "D", F.col("text")).alias("text"))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """conv_id, audit (all edits) and repaired_sha256 (of role:text lines), read in order without holding a conversation."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, audit, digest, lines = None, [], None, 0
        result = lambda: (current, "".join(audit), digest.hexdigest())
        for batch in batches:
            done = []
            for conv_id, edit, line in batch[["conv_id", "edit", "line"]].itertuples(index=False):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append(result())
                    current, audit, digest, lines = conv_id, [], hashlib.sha256(), 0
                audit.append(edit)
                if edit != "D":
                    digest.update(b"\n" * (lines > 0) + line)
                    lines += 1
            yield pd.DataFrame(done, columns=columns)
        if digest is not None:
            yield pd.DataFrame([result()], columns=columns)

    columns = ["conv_id", "audit", "repaired_sha256"]
    line = F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text").cast("binary"))
    return (repaired.select("conv_id", "place", "step", "edit", line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .mapInPandas(read, f"conv_id {dict(repaired.dtypes)['conv_id']}, audit string, repaired_sha256 string"))


def conversation_costs(costs: DataFrame) -> DataFrame:
    """conv_id, cost of the cheapest edits, and illegal (neighbouring roles that may not follow each other)."""

    @F.pandas_udf("long")
    def illegal(before: pd.Series, initials: pd.Series) -> pd.Series:
        return pd.Series([sum(b + i[k:k + 1] not in LEGAL for k, b in enumerate(a + i[:-1], 1 - len(a))) for a, i in zip(before, initials)], dtype="int64")

    # where a guess was off by a constant, the cost is off by as much
    following = F.lead("start").over(Window.partitionBy("conv_id").orderBy("stretch"))
    off = F.coalesce(F.get(following, F.lit(0)) - F.get("end", F.lit(0)), F.lit(0))
    return (costs.withColumn("off", off).withColumn("illegal", illegal("before", "initials")).groupBy("conv_id")
            .agg((F.get(F.min_by("start", "stretch"), F.lit(NOTHING)) + F.sum("off")).alias("cost"), F.sum("illegal").alias("illegal")))


def plain_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text; a missing role or text counts as one space."""
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: conv_id, place, step, edit, turn, role and text.

    Rows of ``turns`` (conv_id, turn, role, text) are taken by turn, a missing turn first, then by role and text.
    Blank rows and those that repeat an earlier role and text go, others may be kept (K), get the role of user or
    assistant (R), or go too (D); empty turns may be put in (I). Sort by place and step for the order of speech.
    """
    rows = find_faults(plain_turns(turns))
    return repaired_rows(rows, stretch_edits(settle_costs(stretches(rows)))).where("edit <> 'D'")


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and what its repair does: one row per conv_id.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the rows by their first fault,
    ``illegal`` neighbouring roles out of order. ``cost``, ``audit`` (the edits in order) and ``repaired_sha256``
    describe the repair. ``conversations`` (conv_id) adds those without any turn, whose counts are zero.
    """
    rows = find_faults(plain_turns(turns))
    costs = settle_costs(stretches(rows))
    digests = transcript_digests(repaired_rows(rows, stretch_edits(costs)))
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = rows.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *[
        F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")])
    report = counts.join(conversation_costs(costs), "conv_id").join(digests, "conv_id", "left")
    if conversations is not None:
        report = conversations.select("conv_id").distinct().join(report, "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.fillna(0, numbers).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).select("conv_id", *numbers, "audit", "repaired_sha256")
