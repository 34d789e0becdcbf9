"""Toxicity from the nearest labelled examples, by exact TF-IDF cosine.

Terms are all words of the examples and their beginnings. Inverse document frequencies come from all
documents; terms that occur clearly more often in toxic or in harmless examples count in full, all
others a tenth, so that a text's subject doesn't hide its tone. The examples lie in blocks of an
inverted index: each term lists the blocks it occurs in, with its largest weight there, and each of
these entries lists its examples. The sum of the largest weights bounds what any example of a block can
reach, so blocks are visited from the highest bound on until no other can hold one of the k nearest.
The votes of the k nearest, weighted by their cosine, are calibrated to a score from 0 to 1, and the
nearest toxic examples are the evidence.

Defined results: null and empty texts, and texts without any known term, have no neighbour and get the
share of toxic labels as score. Equal cosines prefer the example that comes first in the index.
Repeated rows get equal scores. Without labels of both kinds every score is the share of toxic labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.language_bloom import letters_only
from barsmith.llm.logistic import Logistic, fit_logistic
from barsmith.llm.shared import add_from_arrow, bounded_sample, held_out, read, slices

PER_LABEL = 1000  # labelled texts of each label that are learned from at most
CLEAR = 3.3  # standard errors between the labels; chance gives one term in 1,000 such a difference
UNCLEAR_WEIGHT = 0.1
STEM = 4  # letters of a word beginning
NEIGHBOURS = 15
BLOCK = 128  # examples
ACCEPT = 0.3
SLICE_BYTES = 4_000_000


def _terms_of(word: str) -> tuple[str, ...]:
    return (word, word[:STEM] + "*") if len(word) > STEM else (word,)


def term_counts(texts: pa.Array, terms: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of the given terms in each text, ordered by text and term."""
    parts = pc.split_pattern(pc.utf8_trim(letters_only(texts), " "), " ")
    words = parts.flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    numbers = np.full((len(distinct), 2), -1, np.int64)
    for i, word in enumerate(distinct):
        for j, term in enumerate(_terms_of(word)):
            numbers[i, j] = terms.get(term, -1)
    text = np.repeat(np.arange(len(texts)), np.diff(np.asarray(parts.offsets, dtype=np.int64)))
    found = numbers[np.asarray(words.indices)]
    pairs = (text[:, None] * (len(terms) + 1) + found)[found >= 0]
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs // (len(terms) + 1), pairs % (len(terms) + 1), counts


def term_weights(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Every term of the texts, with full weight where the labels differ clearly in how often they use it."""
    seen: dict[str, list[int]] = {}
    for words, label in zip(letters_only(pa.array(texts, pa.string())).to_pylist(), toxic.tolist()):
        for term in {t for w in set(words.split()) for t in _terms_of(w)}:
            seen.setdefault(term, [0, 0])[label] += 1
    counts = np.array(list(seen.values()), float).reshape(-1, 2)
    totals = np.array([(toxic == 0).sum(), (toxic == 1).sum()], float)
    share = counts / totals
    pooled = counts.sum(1) / totals.sum()
    z = np.abs(share[:, 1] - share[:, 0]) / np.sqrt(pooled * (1 - pooled) * (1 / totals).sum() + 1e-9)
    return dict(zip(seen, np.where(z > CLEAR, 1.0, UNCLEAR_WEIGHT).tolist()))


def _members(starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all members of the given groups, one group after another, and the groups' sizes."""
    sizes = starts[groups + 1] - starts[groups]
    return np.arange(sizes.sum()) + np.repeat(starts[groups] - np.cumsum(sizes) + sizes, sizes), sizes


@dataclass
class NeighbourIndex:
    """Labelled examples as unit vectors in an inverted index: term, block entries, examples."""

    terms: dict[str, int]
    term_weights: np.ndarray
    labels: np.ndarray
    example_ids: np.ndarray
    entries: np.ndarray  # where each term's entries start
    blocks: np.ndarray  # block of each entry
    largest: np.ndarray  # largest weight in each entry
    postings: np.ndarray  # where each entry's examples start
    examples: np.ndarray
    weights: np.ndarray
    share: float = 0.0
    calibration: Logistic | None = None

    @classmethod
    def build(cls, terms: dict[str, int], weights: np.ndarray, texts: list[str], labels: np.ndarray, ids: np.ndarray):
        text, term, count = term_counts(pa.array(texts, pa.string()), terms)
        value = (1 + np.log(count)) * weights[term]
        value /= np.sqrt(np.bincount(text, value ** 2, len(texts)))[text]
        # Examples that share their heaviest term become neighbours in a block, which keeps bounds low.
        heaviest = np.full(len(texts), -1)
        rising = np.lexsort((value, text))
        heaviest[text[rising]] = term[rising]
        order = np.argsort(heaviest, kind="stable")
        place = np.empty(len(texts), np.int64)
        place[order] = np.arange(len(texts))
        example = place[text]
        by_term = np.lexsort((example, term))
        term, example, value = term[by_term], example[by_term], value[by_term]
        block = example // BLOCK
        first = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        return cls(terms, weights, labels[order], ids[order],
                   np.searchsorted(term[first], np.arange(len(terms) + 1)), block[first],
                   np.maximum.reduceat(value, first) if len(first) else value, np.append(first, len(term)), example, value)

    def nearest(self, terms: np.ndarray, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the k nearest examples with a positive cosine."""
        entries, sizes = _members(self.entries, terms)
        values, blocks = np.repeat(vector, sizes), self.blocks[entries]
        bounds = np.bincount(blocks, values * self.largest[entries], -(-len(self.labels) // BLOCK))
        order = np.argsort(-bounds, kind="stable")
        cosines, least, done, step = np.zeros(len(self.labels)), 0.0, 0, 4
        while done < len(order) and bounds[order[done]] > max(0.0, least - 1e-12):
            visited = np.zeros(len(order), bool)
            visited[order[done:done + step]] = True
            visited &= bounds >= least - 1e-12
            chosen = np.flatnonzero(visited[blocks])
            postings, sizes = _members(self.postings, entries[chosen])
            cosines += np.bincount(self.examples[postings], np.repeat(values[chosen], sizes) * self.weights[postings],
                                   len(cosines))
            done, step = done + step, 2 * step
            least = np.partition(cosines, -k)[-k] if len(cosines) >= k else 0.0
        best = np.argsort(-cosines, kind="stable")[:k]
        best = best[cosines[best] > 0]
        return best, cosines[best]

    def votes(self, texts: pa.Array, k: int = NEIGHBOURS) -> tuple[np.ndarray, list[list[int]]]:
        """For each text the toxic and harmless votes, and the ids of its nearest toxic neighbours."""
        features, evidence = np.zeros((len(texts), 2)), [[] for _ in range(len(texts))]
        text, term, count = term_counts(texts, self.terms)
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(text)]):
            vector = (1 + np.log(count[a:b])) * self.term_weights[term[a:b]]
            vector /= np.sqrt((vector ** 2).sum())
            numbers, cosines = self.nearest(term[a:b], vector, k)
            toxic = self.labels[numbers] == 1
            features[text[a]] = cosines[toxic].sum() / k, cosines[~toxic].sum() / k
            evidence[text[a]] = self.example_ids[numbers[toxic]][:3].tolist()
        return features, evidence

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        features, evidence = self.votes(texts)
        return np.where(features.any(1), self.calibration.predict(features), self.share), evidence


def learn_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> NeighbourIndex:
    """An index of half of at most ``per_label`` texts of each label outside the held-out fold.

    The other half calibrates the votes. Document frequencies are counted over all documents.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = F.broadcast(bounded_sample(known.select("doc_id", "toxic"), "doc_id", "toxic", per_label)
                         .groupBy("doc_id").agg(F.max("toxic").alias("_toxic")))
    rows = (documents.select("doc_id", "text").join(chosen, "doc_id")
            .select("doc_id", "text", "_toxic", F.xxhash64("doc_id").alias("_order")).collect())
    rows.sort(key=lambda r: (r["_order"], r["text"] or ""))
    toxic = np.array([r["_toxic"] for r in rows], np.int64)
    texts, ids = [r["text"] or "" for r in rows], np.array([r["doc_id"] for r in rows], np.int64)
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    both = len(set(toxic.tolist())) == 2
    weights = term_weights(texts, toxic) if both else {}
    terms = {t: i for i, t in enumerate(weights)}

    def frequencies(batches):
        total = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for first, count in slices(batch.column(0), SLICE_BYTES):
                _, term, _ = term_counts(batch.column(0).slice(first, count), terms)
                total += np.bincount(term, minlength=len(total))
                total[-1] += count
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "documents"])

    counted = (documents.select("text").mapInArrow(frequencies, "term bigint, documents bigint")
               .groupBy("term").agg(F.sum("documents").alias("documents")).toPandas())
    frequency = np.zeros(len(terms) + 1)
    frequency[counted["term"].to_numpy(int)] = counted["documents"]
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    index = NeighbourIndex.build(terms, idf * np.array(list(weights.values())), texts[0::2], toxic[0::2], ids[0::2])
    rest = texts[1::2] if both else []
    features = index.votes(pa.array(rest, pa.string()))[0] if rest else np.zeros((1, 2))
    index.share, index.calibration = share, fit_logistic(features, toxic[1::2] if rest else np.zeros(1), share)
    return index


def score_toxicity(documents: DataFrame, index: NeighbourIndex, score_col: str = "toxicity",
                   evidence_col: str = "toxic_examples") -> DataFrame:
    """``documents`` with a score and the ids of up to three toxic examples that are nearest."""
    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        scores, evidence = index.scores(batch.column("text"))
        return [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))]

    return add_from_arrow(documents, f"`{score_col}` double, `{evidence_col}` array<bigint>", score, SLICE_BYTES)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    index = learn_toxicity(documents, read(spark, tables_dir, "labels"))
    return score_toxicity(documents, index, "score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"), "toxic_examples")
