"""Removes passages that a corpus has already had, word for word.

A window is 20 consecutive words of a document. Every window whose words also begin
earlier, in a document with a smaller id or further up in the same one, is repeated, and
the words it covers are removed.

Equal windows have to meet in one place without sending the whole corpus there:

1. Every window has an anchor, the eight-word run with the smallest hash in it, so equal
   windows have equal anchors. Anchors are counted; a window whose anchor occurs once in
   the corpus is new, and most text is settled by that.
2. What remains are runs of neighbouring windows with one anchor. Equal runs are merged,
   keeping the earliest, and dealt by anchor to shards of a fixed size. An anchor that
   too many different runs share is dealt out window by window instead.
3. Each shard builds a compressed full-text index of its runs (``word_index``) and
   streams the runs through it: searched backwards, each tells how far it matches
   something earlier. Windows that match nothing earlier are first occurrences.
4. A document loses its windows with repeated anchors, except first occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.scratch import Scratch
from martlake.llm.shingles import ordered_hashes, text_bytes, words
from martlake.llm.word_index import BREAK, LONE, WordIndex

WINDOW = 20
ANCHOR = 8  # words; shorter anchors repeat by chance, longer ones change more often
_LONGEST = 32  # words in a run of windows
_RUN = _LONGEST - WINDOW + 1  # windows in it
SHARD = 16_384  # runs that an index holds, about
CROWD = 2048  # different runs with one anchor, from which on it is dealt out window by window

_NO_ID = (1 << 63) - 1  # documents without an id come last


def anchor_runs(found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: anchor, first window and number of windows."""
    if len(found) < WINDOW:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    least, span = ordered_hashes(found, ANCHOR), 1
    place = np.arange(len(least))  # of the anchor; runs end where it moves, so no run repeats a window
    while span < WINDOW - ANCHOR + 1:  # the minimum over 1, 2, 4 and so on hashes
        step = min(span, WINDOW - ANCHOR + 1 - span)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        span += step
    change = np.concatenate([[True], place[1:] != place[:-1]])
    begin = np.flatnonzero(change)
    change |= (np.arange(len(least)) - begin[np.cumsum(change) - 1]) % _RUN == 0
    start = np.flatnonzero(change)
    return least[start].view(np.int64), start, np.diff(start, append=len(least))


def _identified(docs: DataFrame) -> DataFrame:
    """doc_id, text, and what tells documents apart and orders them: id and version."""
    return docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"),
        F.xxhash64("text", F.col("doc_id").isNull()).alias("version"),
    )


def _anchors(docs: DataFrame) -> DataFrame:
    """One row per run of windows: its anchor, its document and its place (first window * 64 + windows)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [anchor_runs(words(text, lower=False)) for text in text_bytes(batch.column(0))]
            counts = np.array([len(start) for _, start, _ in runs], dtype=np.int64)
            anchor, start, windows = (np.concatenate([run[k] for run in runs] or [[]]).astype(np.int64) for k in range(3))
            ids = [np.repeat(batch.column(k).to_numpy(), counts) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column) for column in (anchor, *ids, start * 64 + windows)], ["anchor", "id", "version", "place"]
            )

    return docs.select("text", "id", "version").mapInArrow(read, "anchor long, id long, version long, place long")


def _kept(found: list[bytes], runs: list[int] | None, first: list[int] | None) -> tuple[int, int, str]:
    """Words, removed words, and SHA-256 of the kept ones; ``first`` holds places of windows that stay."""
    repeated = np.zeros(len(found) + 1, dtype=np.int64)
    for place in runs or []:
        repeated[place // 64 : place // 64 + place % 64] = 1
    repeated[np.array(first or [], dtype=np.int64)] = 0
    covered = np.cumsum(repeated)
    covered[WINDOW:] -= covered[:-WINDOW].copy()
    kept = [word for word, times in zip(found, covered.tolist()) if not times] if repeated.any() else found
    return len(found), len(found) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def _settled(suspects: DataFrame) -> DataFrame:
    """Results of documents without repeated anchors; the others keep their text and wait."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            settled = batch.column(4).is_null()
            texts = text_bytes(batch.column(1).filter(settled))
            results = iter([_kept((text or b"").split(), None, None) for text in texts])
            rows = [next(results) if done else (None, None, None) for done in settled.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pc.if_else(settled, None, batch.column(1)), *(batch.column(k) for k in (2, 3, 4)),
                    *(pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))),
                ],
                ["doc_id", "text", "id", "version", "runs", "n_words", "n_removed", "kept_sha256"],
            )

    return suspects.select("doc_id", "text", "id", "version", "runs").mapInArrow(
        settle,
        "doc_id long, text string, id long, version long, runs array<long>, n_words long, n_removed long, kept_sha256 string",
    )


_CONTENT = "anchor long, content string, id long, version long, start long"


def _contents(waiting: DataFrame) -> DataFrame:
    """The words of every suspect run, joined by spaces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, anchors, begins = [], [], []
            for text, places in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist()):
                known, starts, _ = anchor_runs(words(text, lower=False))
                found, begin = text.split(), np.array(places) // 64
                anchors.append(known[np.searchsorted(starts, begin)])
                begins.append(begin)
                contents += [b" ".join(found[p // 64 : p // 64 + p % 64 + WINDOW - 1]) for p in places]
            counts = [len(begin) for begin in begins]
            ids = [np.repeat(batch.column(k).to_numpy(), counts) for k in (2, 3)]
            if contents:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(anchors)), pa.array(contents, pa.binary()).cast(pa.string()),
                        *map(pa.array, ids), pa.array(np.concatenate(begins)),
                    ],
                    ["anchor", "content", "id", "version", "start"],
                )

    return waiting.select("text", "runs", "id", "version").mapInArrow(cut, _CONTENT)


def _earliest(contents: DataFrame) -> DataFrame:
    """Equal runs merged into the earliest of them."""
    return contents.groupBy("anchor", "content").agg(F.min(F.struct("id", "version", "start")).alias("at")).select(
        "anchor", "content", "at.*"
    )


def _single_windows(contents: DataFrame) -> DataFrame:
    """Every window of the runs as a run of its own, dealt by all its words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, content, id_, version, start in zip(*(column.to_pylist() for column in batch.columns)):
                found = content.split(" ")
                rows += [(" ".join(found[i : i + WINDOW]), id_, version, start + i) for i in range(len(found) - WINDOW + 1)]
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], ["content", "id", "version", "start"]
            )

    windows = contents.mapInArrow(cut, "content string, id long, version long, start long")
    return windows.select(F.xxhash64("content").alias("anchor"), "*")


def first_windows(contents: list[str] | pa.Array, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Windows of some texts, given in order, that do not occur earlier in them: text number and place in it.

    Texts are words joined by single spaces, ``width`` at least and ``_LONGEST`` at most.
    """
    split = pc.split_pattern(pa.array(contents, pa.large_string()), " ")
    length = pc.list_value_length(split).to_numpy()
    coded = split.flatten().dictionary_encode()
    numbers = coded.indices.to_numpy()
    often = np.bincount(numbers) > 1
    symbols = np.where(often, np.cumsum(often) + LONE, LONE)[numbers]
    first = np.cumsum(length + 1) - length - 1  # a break follows each text
    text = np.full(int(length.sum()) + len(length), BREAK, dtype=np.int64)
    text[np.arange(len(symbols)) + np.repeat(np.arange(len(length)), length)] = symbols
    repeated = WordIndex(text, _LONGEST).repeated(first, first + length - width, width)
    windows = length - width + 1
    number = np.repeat(np.arange(len(length)), windows)
    place = np.arange(len(number)) - np.repeat(np.cumsum(windows) - windows, windows)
    new = ~repeated[first[number] + place]
    return number[new], place[new]


def _first_occurrences(runs: DataFrame, shards: int) -> DataFrame:
    """Per document (id, version) the windows of ``runs`` that no earlier text of their shard has."""

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("version", "ascending"), ("start", "ascending")])
        number, place = first_windows(table["content"].combine_chunks())
        found = table.select(["id", "version", "start"]).take(pa.array(number))
        return found.set_column(2, "start", pc.add(found["start"], pa.array(place)))

    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    found = runs.groupBy(shard).applyInArrow(search, "id long, version long, start long")
    return found.groupBy("id", "version").agg(F.collect_list("start").alias("first"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 of every document (doc_id, text).

    Words are parted by ASCII white space and compared as they are. kept_sha256 is the
    hash of the kept words, joined by single spaces. Windows are judged on the text as it
    came in. Documents without an id come last; rows that share an id come in a fixed
    order of their own. Rows equal in both are one document: each gets its result. An
    absent or empty text has no words, a text of fewer than 20 loses none.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    identified = _identified(docs)
    anchors = scratch.write("anchors", _anchors(identified))
    # Written first, so that Spark can split an anchor with very many rows when it joins them.
    common = scratch.write("common", anchors.groupBy("anchor").count().filter("count > 1").select("anchor"))
    scratch.release()
    # Anchors and their shuffles are gone from the disks before the texts are shuffled.
    runs = scratch.write("suspects", anchors.join(common, "anchor").groupBy("id", "version").agg(F.collect_set("place").alias("runs")))
    scratch.drop("anchors")
    scratch.release()
    read = scratch.write("documents", _settled(identified.join(runs, ["id", "version"], "left")))
    scratch.drop("suspects")
    scratch.release()
    waiting = read.filter("runs is not null")

    merged = scratch.write("runs", _earliest(_contents(waiting)))
    scratch.release()
    crowds = scratch.write("crowds", merged.groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor"))
    crowded = scratch.write("windows", _earliest(_single_windows(merged.join(crowds, "anchor", "left_semi"))))
    dealt = merged.join(crowds, "anchor", "left_anti").unionByName(crowded)
    first = _first_occurrences(dealt, 1 + (merged.count() + crowded.count()) // SHARD)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = text_bytes(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist()
            rows = [_kept(text.split(), places, new) for text, places, new in zip(*columns)]
            kinds = [pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds))],
                ["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    result = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    finished = waiting.join(first, ["id", "version"], "left").select("doc_id", "text", "runs", "first").mapInArrow(finish, result)
    return read.filter("runs is null").select(finished.columns).unionByName(finished)
