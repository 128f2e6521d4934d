"""A mix of overlapping sources with a given number of words from each.

Documents that are in the same sources are interchangeable, so they are first added up by that
pattern. A minimum-cost flow then sends words from patterns to sources. Each further repetition
of a pattern costs more, so nothing is repeated while fresh words could do. Last, whole documents
are chosen by a seeded hash until each pattern's share is full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.components import stored

#: How often a document can be in the mix.
REPEATS = 3
#: Parts that the documents of a pattern and length are dealt to; a part is taken whole or not.
PARTS = 1024


def shares(sizes: Mapping[Hashable, int], weights: Mapping[Hashable, float], repeats: int = REPEATS) -> dict[Hashable, float]:
    """Each source's words if the total of ``sizes`` is shared by weight, but at most ``repeats`` times its size.

    What a source can't take goes to the others by weight, until none is above.
    """
    out: dict[Hashable, float] = {}
    open_, left = set(sizes), float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > repeats * sizes[s]}
        out |= {s: float(repeats * sizes[s]) for s in full} if full else {s: left * weights[s] / total for s in open_}
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


def flow(patterns: Mapping[tuple, int], targets: Mapping[Hashable, float], repeats: int = REPEATS) -> dict[tuple, int]:
    """The words to take of each pattern (its sources, and how many words it has) to meet the sources' targets.

    Each round sends as much as fits along the cheapest way that is left, which may take back
    what an earlier one sent. Where the targets can't be met, as much as possible is sent.
    """
    start, end = ("start",), ("end",)
    arcs: dict[tuple, list[list]] = defaultdict(list)  # of each node: [to, room, cost, the way back]

    def connect(a: tuple, b: tuple, room: float, cost: int) -> None:
        there, back = [b, room, cost, None], [a, 0, -cost, None]
        there[3], back[3] = back, there
        arcs[a].append(there)
        arcs[b].append(back)

    for sources, size in patterns.items():
        for time in range(repeats):
            connect(start, ("pattern", sources), size, time)
        for source in sources:
            connect(("pattern", sources), ("source", source), repeats * size, 0)
    for source, target in targets.items():
        connect(("source", source), end, round(target), 0)
    while True:
        cost, way, queue = {start: 0}, {}, [start]
        for node in queue:  # nodes come again when a cheaper way to them is found
            for arc in arcs[node]:
                if arc[1] > 0 and cost[node] + arc[2] < cost.get(arc[0], 1 << 60):
                    cost[arc[0]], way[arc[0]] = cost[node] + arc[2], arc
                    queue.append(arc[0])
        if end not in way:
            break
        path, node = [], end
        while node != start:
            path.append(way[node])
            node = way[node][3][0]
        room = min(arc[1] for arc in path)
        for arc in path:
            arc[1] -= room
            arc[3][1] += room
    return {sources: sum(arc[3][1] for arc in arcs[start] if arc[0] == ("pattern", sources)) for sources in patterns}


def chosen(parts: Iterable[tuple[int, int, int]], wanted: int) -> list[tuple[int, int]]:
    """The parts (length class, number, words) that hold about ``wanted`` words, evenly over all lengths.

    Each class gives its share. What is missing because no further part fits is left to the next
    shorter ones, so the total is as near as the smallest parts allow.
    """
    classes = defaultdict(list)
    for length, number, words in sorted(parts):
        classes[length].append((number, words))
    total, out, left = sum(words for of in classes.values() for _, words in of), [], 0.0
    for length in sorted(classes, reverse=True):
        left += wanted * sum(words for _, words in classes[length]) / total if total else 0
        for number, words in classes[length]:
            if 0 < words <= left + 0.5:
                left -= words
                out.append((length, number))
    return out


def mix(docs: DataFrame, targets: Mapping[str | None, float], repeats: int = REPEATS, seed: int = 0) -> DataFrame:
    """Choose documents so that each source gives its target number of words.

    docs has doc_id, size (its words; null counts as 0) and sources (an array of the sources that
    it is in, where null can be one of them). Returns doc_id, size, sources and ``times``: how
    often the mix takes the document, 0 to ``repeats``. Documents in no source with a target
    aren't taken. The choice depends on ``seed`` and doc_id alone, so reruns agree; rows with the
    same doc_id, length and sources are taken together.

    What goes through this process is one row for each pattern, length class and part: some ten
    thousand for a pattern, however many documents there are.
    """
    named = docs.select("doc_id", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"), F.coalesce("sources", F.array()).alias("sources"))
    keyed = stored(named.withColumns({
        "pattern": F.to_json(F.array_sort(F.array_distinct("sources"))),
        "length": F.length(F.bin("size")),  # doubles from class to class
        "part": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS)).cast("int"),
    }))
    found = keyed.groupBy("pattern", "length", "part").agg(F.sum("size").alias("words"), F.first("sources").alias("sources")).collect()
    of, parts = {}, defaultdict(list)
    for row in found:
        of[row.pattern] = tuple(s for s in dict.fromkeys(row.sources) if s in targets)
        parts[row.pattern].append((row.length, row.part, row.words))
    sizes: dict[tuple, int] = defaultdict(int)
    for pattern, rows in parts.items():
        sizes[of[pattern]] += sum(words for *_, words in rows)
    taken, plan = flow(sizes, targets, repeats), []
    for pattern, rows in parts.items():
        size, total = sum(words for *_, words in rows), sizes[of[pattern]]
        whole, rest = divmod(taken[of[pattern]], total) if total else (0, 0)
        more = set(chosen(rows, round(rest * size / total))) if rest else set()
        plan += [(pattern, length, part, whole + ((length, part) in more)) for length, part, _ in rows]
    times = docs.sparkSession.createDataFrame(plan, "pattern string, length int, part int, times int")
    return keyed.join(times, ["pattern", "length", "part"]).select("doc_id", "size", "sources", "times")
