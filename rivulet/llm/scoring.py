"""Scoring documents with a subword lattice.

The pieces of an existing vocabulary cut a word in many ways. Its probability is the
sum over all of them, found by a forward pass in log space. The pieces weigh what the
vocabulary's own scores say. A word seen in training is one more way through its
lattice, weighted by its frequency against the chance of meeting a new word. A document
is its words and one end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.storage import stored
from rivulet.llm.words import utf8

#: Marks the start of a word in the vocabulary; a text's end is a piece too.
START, END = "▁", "</s>"
WORDS_A_TASK = 50_000


def piece_weights(model_file: str) -> dict[str, float]:
    """Piece to probability from the scores of a SentencePiece model.

    The scores of a BPE vocabulary are minus the rank of each merge; by Zipf's law, a
    piece's weight is then one over its rank. Single characters come last there.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [i for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_unknown(i)]
    weights = {model.id_to_piece(i): 1 / (1 - min(0.0, model.get_score(i))) for i in pieces if not model.is_byte(i)}
    least = min(weights.values(), default=1.0)
    weights |= {f"<0x{b:02X}>": least for b in range(256)} | {END: 0.01, START: least}
    total = sum(weights.values())
    return {p: w / total for p, w in weights.items()}


class Lattice:
    """All cuts of a word into weighted pieces; unknown characters fall back to bytes."""

    def __init__(self, weights: Mapping[str, float]):
        self.logs = {p: math.log(w) for p, w in weights.items()}
        self.longest = max((len(p) for p in self.logs if p[0] != "<"), default=1)

    def score(self, word: str) -> float:
        """Natural logarithm of the word's probability."""
        text, logs, reached = START + word, self.logs, [0.0]
        for end in range(1, len(text) + 1):
            begin = max(0, end - self.longest)
            ways = [reached[start] + log for start in range(begin, end) if (log := logs.get(text[start:end])) is not None]
            if text[end - 1] not in logs:
                ways.append(reached[-1] + sum(logs[f"<0x{b:02X}>"] for b in text[end - 1].encode()))
            high = max(ways)
            reached.append(high + math.log(sum([math.exp(way - high) for way in ways])) if len(ways) > 1 else high)
        return reached[-1]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learned, held = Counter(), Counter()
        for text, out in zip(utf8(batch["text"]), batch["held_out"].to_pylist(), strict=True):
            (held if out else learned).update(text.lower().split())
        words = list(learned | held)
        yield pa.RecordBatch.from_arrays([
            pa.array(words, pa.binary()).cast(pa.string()), pa.array([learned[w] for w in words], pa.int64()),
            pa.array([held[w] for w in words], pa.int64())], names=["word", "learned", "held"])


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The words of the highest counts ``n``, ``most`` of them or somewhat fewer.

    Words are counted by the size of n, so that less than 1100 rows tell where to stop.
    Words with about equal counts are in or out together.
    """
    size = F.floor(F.log2("n") * 16)
    least, total = None, 0
    for row in words.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    return words.where(size >= least if least is not None else F.lit(False))


def score_documents(docs: DataFrame, held_out: Column, model_file: str, common: int = 100_000) -> DataFrame:
    """Log10 probabilities of every document, with what was learned from the others.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    Tokens are the words, A to Z in lower case, and one end. ``base_score`` is that of
    single words with one added to each count; ``score`` that of the subword lattice.
    Every row stays; a null text is empty, a null ``held_out`` false. Without training
    documents, only the vocabulary speaks.

    The most frequent words, ``common`` at most, go to every worker, which settles most of a
    text. The other words are counted per document and joined.
    """
    spark = docs.sparkSession
    docs = docs.select(docs["doc_id"], docs["text"], F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = docs.select("text", "held_out").mapInArrow(_counted, "word string, learned long, held long")
    words = stored(counts.groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("held").alias("held")), "words")
    texts = docs.where("not held_out").count()
    n, kinds, once = words.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0), F.count_if(F.col("learned") == 1)).first()
    n, kinds = n + texts, kinds + (texts > 0)
    lattice = Lattice(piece_weights(model_file))
    added = math.log10(n + kinds + 1)
    new = (once + 1) / (n + 2)  # after Good and Turing

    def score(spelt: pa.Array) -> pa.Array:
        return pa.array([lattice.score(w) / math.log(10) for w in spelt.to_pylist()], pa.float64())

    score.__annotations__ = {"spelt": pa.Array, "return": pa.Array}
    # Scoring takes long for its few bytes, so it needs more tasks than a shuffle gives.
    dealt = words.repartition(words.count() // WORDS_A_TASK + 1, "word")
    scored = dealt.select("word", "learned", (F.col("learned") + F.col("held")).alias("n"), F.arrow_udf(score, "double")("word").alias("score"))
    seen = F.log10(F.col("learned") * ((1 - new) / max(n, 1)) + new * F.pow(F.lit(10.0), F.col("score")))
    scored = stored(scored.withColumn("score", F.when(F.col("learned") > 0, seen).otherwise(F.col("score") + math.log10(new))), "word-scores")
    rows = most_frequent(scored, common).select("word", "learned", "score").toPandas()
    known = spark.sparkContext.broadcast({w.encode(): i for i, w in enumerate(rows["word"])})
    # The last row is for words that are not common.
    values = np.zeros((len(rows) + 1, 3))
    values[:-1] = np.stack([rows["learned"] > 0, np.log10(rows["learned"] + 1.0) - added, rows["score"]], 1)
    values = spark.sparkContext.broadcast(values)
    end = (int(texts > 0), math.log10(texts + 1) - added, math.log10(texts * (1 - new) / max(n, 1) + new * math.exp(lattice.logs[END])))

    rare = T.StructType([T.StructField("word", T.StringType()), T.StructField("times", T.LongType())])
    kind = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()), T.StructField("base_score", T.DoubleType()),
                         T.StructField("score", T.DoubleType()), T.StructField("rare", T.ArrayType(rare))])

    def settle(texts: pa.Array) -> pa.Array:
        table, out = known.value, []
        for text in utf8(texts):
            tokens = text.lower().split()
            places = [table.get(w, -1) for w in tokens]
            seen, base, model = values.value[places].sum(0) + end if places else end
            left = Counter(w for w, place in zip(tokens, places, strict=True) if place < 0)
            out.append({"n_tokens": len(tokens) + 1, "n_known": int(seen), "base_score": base, "score": model,
                        "rare": [{"word": w.decode(), "times": c} for w, c in left.items()]})
        return pa.array(out, pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()),
                                        ("rare", pa.list_(pa.struct([("word", pa.string()), ("times", pa.int64())])))]))

    settle.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    settled = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", F.arrow_udf(settle, kind)("text").alias("s"))
                     .select("row", "doc_id", "held_out", "s.*"), "settled")
    rest = (settled.select("row", F.inline("rare")).join(scored, "word").groupBy(F.col("row").alias("rest_row"))
            .agg(F.sum(F.when(F.col("learned") > 0, F.col("times")).otherwise(0)).alias("rest_known"),
                 F.sum(F.col("times") * (F.log10(F.col("learned") + 1) - F.lit(added))).alias("rest_base"),
                 F.sum(F.col("times") * F.col("score")).alias("rest_score")))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return settled.join(rest, F.col("row") == F.col("rest_row"), "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "rest_known"), F.lit(n).cast("long").alias("train_tokens"),
        plus("base_score", "rest_base"), plus("score", "rest_score"))
