"""Mix overlapping sources to target weights by min-cost flow.

Sources overlap where they hold the same text. Texts are grouped by their
membership pattern, the set of sources that hold them. A flow then routes
words from patterns to sources so that every source reaches its target, and
charges each further repetition of a text more than the one before: words that
only one source holds are repeated last where several could serve. The flow
sees one number per pattern and source, never documents. Documents are then
taken in a seeded order until each flow is met.
"""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import running_totals, written

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
WORD_COUNT = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"


def targets(sizes: list[float], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the total of ``sizes`` by weight. A target stops at ``most`` times
    its source's size; the excess is shared again among the others."""
    out, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in sorted(open_))
        over = {i for i in open_ if rest * weights[i] / total > most * sizes[i]}
        if not over:
            for i in open_:
                out[i] = rest * weights[i] / total
            break
        for i in sorted(over):
            out[i] = float(most * sizes[i])
            rest -= out[i]
        open_ -= over
    return out


def route(unique: np.ndarray, held: np.ndarray, wanted: np.ndarray, most: int = MOST_REPEATS) -> np.ndarray:
    """Words of each pattern (row) that go to each source (column).

    ``unique`` has the words of each pattern's distinct texts, ``held`` the
    words of its rows in each source, ``wanted`` the targets. A source takes
    at most ``most`` times what it holds. The first use of a pattern's words
    is free and each further use costs more than the last, so flow is added
    level by level: augmenting paths may shift earlier flow between sources
    but never need to undo a cheaper level.
    """
    flow, room = np.zeros(held.shape), most * held.astype(float)
    need = wanted.astype(float).copy()
    tiny = 1e-6
    level = 0
    while need.max(initial=0) > tiny:
        level += 1
        last = level > most * held.shape[1]
        supply = (np.full(len(unique), np.inf) if last
                  else np.maximum(0.0, level * unique - flow.sum(axis=1)))
        moved = True
        while moved and need.max(initial=0) > tiny:
            moved = _augment(flow, room, need, supply, tiny)
        if last:
            break
    return flow


def _augment(flow: np.ndarray, room: np.ndarray, need: np.ndarray, supply: np.ndarray, tiny: float) -> bool:
    """Add flow along one shortest path from a pattern with supply to a source
    in need, moving flow of other patterns between sources on the way."""
    came: dict[int, tuple[int, int]] = {}
    queue: deque[int] = deque()
    for q in range(len(need)):
        fit = np.where(supply > tiny, room[:, q] - flow[:, q], 0.0)
        if len(fit) and fit.max() > tiny:
            came[q] = (-1, int(np.argmax(np.minimum(fit, supply))))
            queue.append(q)
    while queue:
        q = queue.popleft()
        if need[q] > tiny:
            steps = []
            while q >= 0:
                steps.append((q, *came[q]))
                q = came[q][0]
            first = steps[-1]
            amount = min(need[steps[0][0]], supply[first[2]], *(room[p, to] - flow[p, to] for to, _, p in steps),
                         *(flow[p, frm] for _, frm, p in steps if frm >= 0))
            for to, frm, p in steps:
                flow[p, to] += amount
                if frm >= 0:
                    flow[p, frm] -= amount
            supply[first[2]] -= amount
            need[steps[0][0]] -= amount
            return True
        shift = np.minimum(flow[:, q, None], room - flow)
        for to in np.flatnonzero(shift.max(axis=0, initial=0) > tiny):
            if int(to) not in came:
                came[int(to)] = (q, int(np.argmax(shift[:, to])))
                queue.append(int(to))
    return False


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How many words the mix takes of each document.

    Sources in code-point order (a null source last) weigh ``weights`` in
    turn. Returns, per row of ``docs``: ``doc_id``, ``source``, ``size`` (its
    words; 0 for a null text), ``source_size``, ``target`` (of its source) and
    ``taken``: words taken, repetitions counted, at most three times the size.
    The document at the end of a flow gives only the words still missing.
    Reruns with the same seed agree. An empty table gives an empty result.
    """
    sized = written(docs.selectExpr(
        "doc_id", "source", f"CAST(coalesce({WORD_COUNT}, 0) AS bigint) AS size",
        "struct(xxhash64(text) AS h, crc32(encode(text, 'utf-8')) AS c, length(text) AS n) AS text_key"))
    by_source = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    names = sorted((s for s in by_source if s is not None)) + [None] * (None in by_source)
    sizes = [int(by_source[s]) for s in names]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(names))])

    # A text's pattern: the sources that hold it, as sorted source numbers.
    numbers = docs.sparkSession.createDataFrame(
        [(s, i, z, t) for i, (s, z, t) in enumerate(zip(names, sizes, aims))],
        "source string, number int, source_size long, target double")
    numbered = sized.alias("d").join(F.broadcast(numbers).alias("s"), F.expr("d.source <=> s.source")).selectExpr(
        "d.*", "s.number", "s.source_size", "s.target")
    per_text = (numbered.groupBy("text_key").agg(F.sort_array(F.collect_set("number")).alias("pattern"),
                                                 F.max("size").alias("words")))
    several = written(per_text.where("size(pattern) > 1"))
    rows = written(numbered.join(several.select("text_key", "pattern"), "text_key", "left")
                   .selectExpr("doc_id", "source", "size", "source_size", "target", "number",
                               "concat_ws(',', coalesce(pattern, array(number))) AS pattern"))
    held = rows.groupBy("pattern", "number").agg(F.sum("size").alias("words")).collect()
    shared = {r[0]: r[1] for r in several.groupBy(F.expr("concat_ws(',', pattern)")).agg(F.sum("words")).collect()}
    # Copies inside one source count as rows of that source.
    patterns = sorted({r.pattern for r in held})
    place = {p: i for i, p in enumerate(patterns)}
    table = np.zeros((len(patterns), len(names)))
    for r in held:
        table[place[r.pattern], r.number] = r.words
    unique = np.array([float(shared.get(p, table[i].sum())) for i, p in enumerate(patterns)])
    flow = route(unique, table, np.array(aims))
    plan = docs.sparkSession.createDataFrame(
        [(p, q, float(table[i, q]), float(flow[i, q])) for i, p in enumerate(patterns)
         for q in range(len(names)) if table[i, q] > 0],
        "pattern string, number int, held double, flow double")

    order = rows.withColumn("_draw", F.expr(f"xxhash64(doc_id, {int(seed)})"))
    placed = running_totals(order, ["pattern", "number"], ["_draw", "doc_id", "size"], "size")
    # Whole repetitions for all, then the rest in seeded order.
    return placed.join(plan, ["pattern", "number"], "left").selectExpr(
        "doc_id", "source", "size", "source_size", "target",
        "CAST(CASE WHEN size = 0 THEN 0 ELSE size * floor(flow / held) + "
        "greatest(0, least(size, round(flow - held * floor(flow / held)) - _before)) END AS bigint) AS taken")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    A row that is taken in part counts as taken whole. Rows with equal ids
    are taken equally often; rows without an id or words are not taken.
    """
    times = (mixture(docs, weights, seed).where("taken > 0").groupBy("doc_id")
             .agg(F.max(F.expr("CAST(ceil(taken / size) AS int)")).alias("_times")))
    return (docs.join(times, "doc_id").selectExpr("*", "explode(sequence(1, _times)) AS _turn")
            .select(*docs.columns))
