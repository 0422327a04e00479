"""Chat turns from raw transcripts, by a hidden Markov model over their lines.

A transcript comes in parts, such as messages or pages, each with one or more lines of
text. Lines are seen by their speaker marker ("Q:", "**Assistant**:"), by whether they
open a part, end in a question mark, and by their length. Hidden behind each line are a
role and whether a turn begins or goes on. The likeliest roles are found by Viterbi's
algorithm over the whole transcript, so that lines without a marker get theirs from
what stands around them. Turns are then rendered alike, without their markers. A word
before a colon is taken for a marker to remove only if it's a usual speaker name or
opens several lines of the transcript; "Note:" in a single line is text.

Best paths compose: for a block of parts it's enough to know the best score from each
state before it to each state at its end. So the blocks of a long transcript are
decoded on different tasks, joined only by these small tables, and yield exactly the
path that one pass would.

Defined results: a null text is an empty line. Rows without a transcript id form one
transcript, and parts without a number come first. Repeated rows are repeated parts. A
turn ends with its part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Speaker names by the role that they usually stand for.
SPEAKERS = {
    "system": "system context instructions developer",
    "user": "user human customer client question q me prompter asker student",
    "assistant": "assistant ai bot agent answer a model support helper tutor",
}
KIND = {name: kind for kind, role in enumerate(ROLES, 1) for name in SPEAKERS[role].split()}
OTHER_SPEAKER = len(ROLES) + 1
MARKER = regex.compile(r"\s*[#*>\[(<|]*\s*(\p{L}[\p{L}\p{N}_]{0,15})\s*[\])*>|]*\s*:(?!//)[*]*\s*")
SYMBOLS = (OTHER_SPEAKER + 1) * 2 * 2 * 3
#: Two states for each role: a turn begins, a turn goes on. One more stands before the transcript.
STATES, BEFORE = 2 * len(ROLES), 2 * len(ROLES)
BLOCK_PARTS = 64
MAX_TURNS = 20_000


@dataclass
class TurnModel:
    """Log probabilities: of a state after another (or at the start), and of what is seen in a state."""

    steps: np.ndarray
    seen: np.ndarray


def symbols(text: str | None) -> list[int]:
    """What is seen of each line of a part."""
    out = []
    for i, line in enumerate((text or "").split("\n")):
        marker = MARKER.match(line)
        kind = KIND.get(marker[1].lower(), OTHER_SPEAKER) if marker else 0
        size = 0 if len(line) < 60 else 1 if len(line) < 300 else 2
        out.append(((kind * 2 + (i == 0)) * 2 + line.rstrip().endswith("?")) * 3 + size)
    return out


def other_names(texts: list[str]) -> Counter[str]:
    """How many lines open with each name that is no usual speaker's."""
    markers = (MARKER.match(line) for text in texts for line in text.split("\n"))
    return Counter(name for marker in markers if marker and (name := marker[1].lower()) not in KIND)


def fit(turns: DataFrame, id_col: str = "conv_id", part_col: str = "turn", role_col: str = "role", text_col: str = "text", max_turns: int = MAX_TURNS) -> TurnModel:
    """A model from transcripts whose parts are turns of a known role; takes ``max_turns`` of them at most."""
    rows = (
        turns.select(F.col(id_col).alias("id"), F.col(part_col).alias("part"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
        .where(F.col("role").isin(*ROLES) & F.col("id").isNotNull())
        .orderBy(F.xxhash64("id"), "id", "part", "role", "text")
        .limit(max_turns)
        .collect()
    )
    steps, seen = np.full((STATES + 1, STATES), 0.1), np.full((STATES, SYMBOLS), 0.1)
    for role in range(len(ROLES)):  # a turn goes on only in its own role
        others = [s for s in range(STATES + 1) if s // 2 != role]
        steps[others, 2 * role + 1] = 1e-9
    state, transcript = BEFORE, None
    for row in rows:
        if row.id != transcript:
            state, transcript = BEFORE, row.id
        for i, symbol in enumerate(symbols(row.text)):
            now = 2 * ROLES.index(row.role) + (i > 0)
            steps[state, now] += 1
            seen[now, symbol] += 1
            state = now
    return TurnModel(*(np.log(x / x.sum(axis=1, keepdims=True)) for x in (steps, seen)))


def block_scores(model: TurnModel, seen: list[int]) -> np.ndarray:
    """The best score from each state before the lines to each state of the last one."""
    best = model.steps + model.seen[:, seen[0]]
    for symbol in seen[1:]:
        best = (best[:, :, None] + model.steps[None, :STATES]).max(axis=1) + model.seen[:, symbol]
    return best


def block_ends(scores: list[np.ndarray]) -> list[tuple[int, int]]:
    """For each block in order, the state before it and its last state on the best path."""
    total, came = scores[0][BEFORE], [np.full(STATES, BEFORE)]
    for block in scores[1:]:
        ways = total[:, None] + block[:STATES]
        came.append(ways.argmax(axis=0))
        total = ways.max(axis=0)
    ends, last = [], int(total.argmax())
    for before in reversed(came):
        ends.append((int(before[last]), last))
        last = int(before[last])
    return ends[::-1]


def best_path(model: TurnModel, seen: list[int], before: int, last: int) -> list[int]:
    """The best states for the lines between two known states."""
    total, came = model.steps[before] + model.seen[:, seen[0]], []
    for symbol in seen[1:]:
        ways = total[:, None] + model.steps[:STATES]
        came.append(ways.argmax(axis=0))
        total = ways.max(axis=0) + model.seen[:, symbol]
    path = [last]
    for step in reversed(came):
        path.append(int(step[path[-1]]))
    return path[::-1]


def without_marker(line: str, names: Collection[str]) -> str:
    marker = MARKER.match(line)
    return line[marker.end() :] if marker and ((name := marker[1].lower()) in KIND or name in names) else line


def rendered(text: str | None, states: list[int], names: Collection[str] = ()) -> Iterator[tuple[str, str]]:
    """The role and text of each turn of a part; a marker goes where a turn begins.

    ``names`` are the transcript's own speakers, besides the usual ones.
    """
    turn: list[str] = []
    for line, state, after in zip((text or "").split("\n"), states, [*states[1:], 0]):
        turn.append(line if turn or state % 2 else without_marker(line, names))
        if after % 2 == 0:
            role = ROLES[state // 2]
            yield role, f"<|{role}|>\n" + "\n".join(turn)
            turn = []


def recover_turns(parts: DataFrame, model: TurnModel, id_col: str = "conv_id", part_col: str = "turn", text_col: str = "text") -> DataFrame:
    """One row (transcript_id, part, turn, role, text) for each turn; turns are numbered within their part."""
    item = F.struct(F.col(part_col).cast("long").alias("part"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = (
        parts.select(F.col(id_col).alias("id"), F.coalesce(F.floor(F.col(part_col) / BLOCK_PARTS), F.lit(-1)).alias("block"), item.alias("item"))
        .groupBy("id", "block")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )

    def seen_in(items: list) -> list[int]:
        return [symbol for x in items for symbol in symbols(x["text"])]

    @F.pandas_udf("struct<scores: array<double>, names: array<struct<name: string, lines: long>>>")
    def summary(items: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "scores": [block_scores(model, seen_in(x)).ravel() for x in items],
            "names": [[{"name": name, "lines": n} for name, n in other_names([part["text"] for part in x]).items()] for x in items],
        })

    @F.pandas_udf("array<struct<block: long, before: int, last: int, names: array<string>>>")
    def ends(chains: pd.Series) -> pd.Series:
        def of(chain: list) -> list[dict]:
            found = block_ends([np.reshape(x["scores"], (STATES + 1, STATES)) for x in chain])
            lines: Counter[str] = Counter()
            for x in chain:
                lines.update({name["name"]: name["lines"] for name in x["names"]})
            own = [[name["name"] for name in x["names"] if lines[name["name"]] > 1] for x in chain]
            return [{"block": x["block"], "before": a, "last": b, "names": names} for x, (a, b), names in zip(chain, found, own)]

        return pd.Series([of(chain) for chain in chains])

    @F.pandas_udf("array<struct<part: long, turn: int, role: string, text: string>>")
    def turns(items: pd.Series, before: pd.Series, last: pd.Series, names: pd.Series) -> pd.Series:
        def of(block: list, a: int, b: int, own: Collection[str]) -> list[dict]:
            path, speakers, out = iter(best_path(model, seen_in(block), a, b)), set(own), []
            for x in block:
                states = [next(path) for _ in x["text"].split("\n")]
                out += [{"part": x["part"], "turn": n, "role": r, "text": t} for n, (r, t) in enumerate(rendered(x["text"], states, speakers))]
            return out

        return pd.Series([of(*x) for x in zip(items, before, last, names)])

    chain = F.sort_array(F.collect_list(F.struct("block", "found.scores", "found.names")))
    known = (
        blocks.select("id", "block", summary("items").alias("found"))
        .groupBy("id")
        .agg(chain.alias("chain"))
        .select(F.col("id").alias("known_id"), F.explode(ends("chain")).alias("end"))
        .select("known_id", F.col("end.block").alias("known_block"), "end.before", "end.last", "end.names")
    )
    same = F.col("id").eqNullSafe(F.col("known_id")) & (F.col("block") == F.col("known_block"))
    return (
        blocks.join(known, same)
        .select(F.col("id").alias("transcript_id"), F.explode(turns("items", "before", "last", "names")).alias("found"))
        .select("transcript_id", "found.*")
    )
