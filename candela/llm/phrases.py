"""Phrases whose words occur together far more often than apart, per language.

Texts are cut into pieces at punctuation and stored as shards of word numbers. A phrase can only be
frequent if all shorter phrases in it are. So for each length, only phrases made of frequent ones are
looked at, and of those only the ones whose hashes add up to enough over all shards become candidates.

The candidates are sent to the tasks as double-array tries of bounded size. There, all positions of a
shard advance through the trie at once, one word per step, and the states they end in are counted.
These exact counts, summed over all shards, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.words import in_portions
from candela.session import materialize
from candela.sources.tables import read_table

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
# A phrase goes if a longer one has at least this share (in percent) of its occurrences.
COVERED = 80
SHARD_BYTES = 4 << 20
# Stored shards are written and read in groups of about so many bytes, whatever the size of a file.
GROUP_BYTES = 8 << 20
# A filter has about so many bits per entry, but never more than FILTER_BITS.
BITS_PER_ENTRY, FILTER_BITS = 32, 1 << 27
# Hashes leave a task in batches of so many.
ROWS = 100_000
# Candidates in one trie; more of them are counted in several passes.
TRIE_PHRASES = 500_000
# Their counts leave a task in runs of so many.
RUN = 1024

_LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else ord(".") if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
_SHARD = "lang string, words array<string>, counts array<long>, codes binary"


def shards_of(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Texts as numbered words: per shard its language, distinct words, their counts and every word's number from 1.

    A 0 stands between pieces and between texts. Rows without a language are 'und'; null texts have no words.
    """
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0)
            for lang in pc.unique(languages).to_pylist():
                texts = batch.column(1).filter(pc.equal(languages, lang))
                for part in in_portions(texts, SHARD_BYTES):
                    joined = b" . ".join(t.translate(_LOWER).replace(b".", b" . ") for t in texts[part].to_pylist())
                    parts = pc.ascii_split_whitespace(pa.array([joined], pa.large_binary()).cast(pa.large_string())).flatten()
                    found = parts.filter(pc.not_equal(parts, "")).dictionary_encode()
                    number = found.indices.to_numpy().astype(np.int32)
                    breaks = pc.equal(found.dictionary, ".").to_numpy(zero_copy_only=False)
                    codes = np.where(breaks, 0, np.cumsum(~breaks)).astype("<i4")[number] if len(number) else number
                    words = found.dictionary.filter(pa.array(~breaks)).cast(pa.string())
                    if len(words):
                        counts = np.bincount(codes, minlength=len(words) + 1)[1:]
                        whole = [0, len(words)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang]), pa.ListArray.from_arrays(whole, words),
                             pa.ListArray.from_arrays(whole, pa.array(counts, pa.int64())), pa.array([codes.tobytes()])],
                            names=["lang", "words", "counts", "codes"])

    return docs.select(F.coalesce(F.col(language).cast("string"), F.lit("und")),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")).mapInArrow(coded, _SHARD)


def _store_shards(spark: SparkSession, shards: DataFrame) -> DataFrame:
    """The shards, stored so that a task holds few of them at a time.

    Parquet looks at the size of what it holds only every 100 rows or more, which are hundreds of megabytes of shards.
    """
    return materialize(spark, shards, "word_shards", **{
        "compression": "zstd", "parquet.block.size": str(GROUP_BYTES), "parquet.page.size.row.check.min": "1"})


def _word_keys(lang: str, words: pa.Array) -> np.ndarray:
    """XXH64 of each word, changed by its language; the same as _word_key in Spark. The key of 0 is 0."""
    from xxhash import xxh64_intdigest

    keys = np.fromiter((xxh64_intdigest(w, 42) for w in words.to_pylist()), "u8", len(words))
    return np.r_[np.uint64(0), keys ^ np.uint64(xxh64_intdigest(lang, 42))]


def _word_key() -> Column:
    return F.xxhash64("word").bitwiseXOR(F.xxhash64("lang"))


def _joined(keys: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of phrases that are one word longer."""
    mixed = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + word
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


class Filter:
    """Tells which 64-bit keys may be in a set; it never misses one."""

    def __init__(self, keys: DataFrame, name: str):
        entries = keys.count()
        self.bits = min(FILTER_BITS, 1 << max(10, (BITS_PER_ENTRY * entries).bit_length()))
        # Four places per key, each from other bits of it.
        places = [F.shiftrightunsigned(name, 12 * i).bitwiseAND(self.bits - 1) for i in range(4)]
        cells = keys.select(F.explode(F.array(*places)).alias("at")) \
            .groupBy(F.shiftright("at", 5).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 31 AS int))")).alias("set")).toArrow()
        self.table = np.zeros(self.bits // 32, "u4")
        self.table[cells["cell"].to_numpy()] = cells["set"].to_numpy().astype("u4")

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        held = np.ones(len(keys), bool)
        for i in range(4):
            at = (keys >> np.uint64(12 * i)) & np.uint64(self.bits - 1)
            held &= (self.table[at >> np.uint64(5)] >> (at & np.uint64(31)).astype("u4")) & 1 == 1
        return held


def _grown(codes: np.ndarray, keys: np.ndarray, filters: list[Filter]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys of all phrases one word longer than the last filter's, made of phrases that pass all filters."""
    passed = filters[0](keys)
    passed[0] = False
    at = np.flatnonzero(passed[codes]).astype(np.int32)
    grown = keys[codes[at]]
    for length, known in enumerate([*filters[1:], None], 2):
        # Both the phrase without its last word and the one without its first are frequent.
        follows = np.flatnonzero(at[1:] == at[:-1] + 1)
        at, grown = at[follows], _joined(grown[follows], keys[codes[at[follows] + length - 1]])
        if known is not None:
            frequent = known(grown)
            at, grown = at[frequent], grown[frequent]
    return at, grown


def _shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Language, distinct words and codes of each shard."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column(0)[i].as_py(), batch.column(1)[i].values, np.frombuffer(batch.column(2)[i].as_buffer(), "<i4")


def _candidates(spark: SparkSession, shards: DataFrame, words: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """lang and phrase (its words) of all phrases of two words or more that may be frequent.

    Hashes are summed first. Then one of the shards that hold a phrase, told by its mark, spells it out.
    """
    sent = [spark.sparkContext.broadcast(Filter(words.select(_word_key().alias("key")), "key"))]
    spellers = []
    for _ in range(max_words - 1):
        def counted(batches: Iterator[pa.RecordBatch], known: tuple = tuple(sent)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for mark, (lang, own, codes) in zip(batch.column("mark").to_pylist(), _shard_rows([batch])):
                    _, keys = _grown(codes, _word_keys(lang, own), [f.value for f in known])
                    keys, counts = np.unique(keys, return_counts=True)
                    for low in range(0, len(keys), ROWS):
                        part = keys[low:low + ROWS].view("i8")
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, counts[low:low + ROWS], np.full(len(part), mark))],
                                                         names=["key", "n", "mark"])

        sums = shards.mapInArrow(counted, "key long, n long, mark long").groupBy("key").agg(F.sum("n").alias("n"), F.min("mark").alias("mark"))
        frequent = materialize(spark, sums.where(F.col("n") >= min_count).select(
            "key", F.col("key").bitwiseXOR(F.col("mark")).alias("marked")), "phrase_keys")
        sent.append(spark.sparkContext.broadcast(Filter(frequent, "key")))
        spellers.append(spark.sparkContext.broadcast(Filter(frequent, "marked")))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [f.value for f in sent]
        for batch in batches:
            for mark, (lang, own, codes) in zip(batch.column("mark").to_numpy().view("u8"), _shard_rows([batch])):
                keys = _word_keys(lang, own)
                for length, speller in enumerate(spellers, 2):
                    at, grown = _grown(codes, keys, known[:length - 1])
                    mine = speller.value(grown ^ mark)
                    first = at[mine][np.unique(grown[mine], return_index=True)[1]]
                    if len(first):
                        phrases = own.take(pa.array((codes[first[:, None] + np.arange(length)] - 1).ravel()))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(first)), pa.ListArray.from_arrays(np.arange(len(first) + 1) * length, phrases)],
                            names=["lang", "phrase"])

    return shards.mapInArrow(spelled, "lang string, phrase array<string>").distinct()


class Trie:
    """A double array: the state after a word is base[state] + word, if check says that it comes from that state.

    A phrase's first symbol is its language; `ends` has the number of the phrase that ends in a state.
    """

    def __init__(self, languages: pa.Array, phrases: pa.ListArray):
        self.words = pc.unique(pa.concat_arrays([languages, phrases.flatten()]))
        lengths = phrases.value_lengths().to_numpy()
        longest = int(lengths.max(initial=0))
        symbols = np.zeros((len(phrases), longest + 1), np.int64)
        symbols[:, 0] = pc.index_in(languages, self.words).to_numpy() + 1
        column = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
        symbols[np.repeat(np.arange(len(phrases)), lengths), column] = pc.index_in(phrases.flatten(), self.words).to_numpy() + 1

        self.reach, self.free = len(self.words) + 2, 1
        self.base, self.check = np.zeros(1, np.int64), np.zeros(1, np.int64)
        state = np.zeros(len(phrases), np.int64)
        for symbol in symbols.T:
            live = np.flatnonzero(symbol)
            edges, own = np.unique(state[live] * self.reach + symbol[live], return_inverse=True)
            state[live] = self._add_states(edges // self.reach, edges % self.reach)[own]
        self.base, self.check = self.base.astype(np.int32), self.check.astype(np.int32)
        self.ends = np.full(len(self.check), -1, np.int32)
        self.ends[state] = np.arange(len(phrases))

    def _add_states(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Room for the states after sorted (parent, symbol) pairs: large families first, single ones in the gaps."""
        room = 2 * len(parents) + 2 * self.reach
        self.base = np.concatenate([self.base, np.zeros(room, np.int64)])
        self.check = np.concatenate([self.check, np.full(room, -1)])
        places = np.zeros(len(parents), np.int64)
        first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]]) if len(parents) else np.zeros(0, int)
        sizes = np.diff(np.r_[first, len(parents)])
        for i in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
            family = slice(first[i], first[i] + sizes[i])
            offsets = symbols[family] - symbols[first[i]]
            while self.check[self.free] != -1:
                self.free += 1
            start, tries = self.free, 0
            while (self.check[start + offsets] != -1).any():
                tries += 1
                start += 1 + tries // 8  # full stretches are passed over ever faster
                if start + 2 * self.reach > len(self.check):
                    self.base = np.concatenate([self.base, np.zeros(len(self.base), np.int64)])
                    self.check = np.concatenate([self.check, np.full(len(self.check), -1)])
            if tries > 4:  # leave crowded stretches to the single ones
                self.free = start
            places[family] = start + offsets
            self.check[start + offsets] = parents[first[i]]
        alone = first[sizes == 1]
        places[alone] = np.flatnonzero(self.check == -1)[:len(alone)]
        self.check[places[alone]] = parents[alone]
        self.base[parents] = places - symbols
        # Any word may be tried after any state.
        spare = int(places.max(initial=0)) + self.reach + 1
        self.base, self.check = self.base[:max(spare, self._used())], self.check[:max(spare, self._used())]
        return places

    def _used(self) -> int:
        return int(np.flatnonzero(self.check != -1)[-1]) + self.reach + 1

    def count(self, lang: str, words: pa.Array, codes: np.ndarray, longest: int, total: np.ndarray) -> None:
        """Add to `total` how often each phrase occurs in a shard."""
        own = np.r_[0, pc.index_in(words, self.words).fill_null(-1).to_numpy() + 1]
        own = np.r_[own[codes], np.zeros(longest, np.int64)]
        start = pc.index(self.words, lang).as_py() + 1
        if start and self.check[self.base[0] + start] == 0:
            at = np.flatnonzero(own)
            state = np.full(len(at), self.base[0] + start)
            for step in range(longest):
                word = own[at + step]
                after = self.base[state] + word
                goes = (word > 0) & (after > 0)
                goes[goes] = self.check[after[goes]] == state[goes]
                at, state = at[goes], after[goes]
                ended = self.ends[state]
                total += np.bincount(ended[ended >= 0], minlength=len(total))


def _exact_counts(spark: SparkSession, shards: DataFrame, candidates: DataFrame, max_words: int) -> DataFrame:
    """lang, phrase and a, the number of its occurrences, counted with one trie after another."""
    stored = materialize(spark, candidates.select(F.monotonically_increasing_id().alias("id"), "lang", "phrase"), "phrase_candidates")
    parts = max(1, -(-stored.count() // TRIE_PHRASES))
    numbered = stored.withColumn("part", F.pmod(F.xxhash64("lang", "phrase"), F.lit(parts)))
    counts = []
    for part in range(parts):
        own = numbered.where(F.col("part") == part).select("id", "lang", "phrase").toArrow().combine_chunks()
        ids, (lang, phrase) = own["id"].to_numpy(), (pa.concat_arrays(own[c].chunks) if own.num_rows else pa.array([], own[c].type)
                                                     for c in ("lang", "phrase"))
        trie = spark.sparkContext.broadcast((Trie(lang, phrase), ids))

        def counted(batches: Iterator[pa.RecordBatch], sent=trie) -> Iterator[pa.RecordBatch]:
            trie, ids = sent.value
            total = np.zeros(len(ids), np.int64)
            for lang, words, codes in _shard_rows(batches):
                trie.count(lang, words, codes, max_words, total)
            runs = [total[low:low + RUN].astype("<i8").tobytes() for low in range(0, len(total), RUN)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(runs)), pa.int64()), pa.array(runs, pa.binary())], names=["run", "counts"])

        def summed(batches: Iterator[pa.RecordBatch], sent=trie) -> Iterator[pa.RecordBatch]:
            ids, run, total = sent.value[1], None, None
            for batch in batches:
                for number, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                    if number != run:
                        if run is not None:
                            yield pa.RecordBatch.from_arrays([pa.array(ids[run * RUN:(run + 1) * RUN]), pa.array(total)], names=["id", "a"])
                        run, total = number, 0
                    total = total + np.frombuffer(counts.as_buffer(), "<i8")
            if run is not None:
                yield pa.RecordBatch.from_arrays([pa.array(ids[run * RUN:(run + 1) * RUN]), pa.array(total)], names=["id", "a"])

        sums = shards.mapInArrow(counted, "run long, counts binary").repartition("run").sortWithinPartitions("run")
        counts.append(materialize(spark, sums.mapInArrow(summed, "id long, a long"), "phrase_counts"))
        trie.unpersist()
    return stored.join(reduce(DataFrame.unionByName, counts), "id").select("lang", "phrase", "a")


def _scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """The cut of each phrase that scores lowest, with l and r, the occurrences of both parts; `known` has those of all."""
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k")) \
        .withColumns({"left": F.expr("slice(phrase, 1, k)"), "right": F.expr("slice(phrase, k + 1, size(phrase))")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    # The product may pass 64 bits.
    score = F.expr("CAST(2000000 AS DECIMAL(18,0)) * CAST(a AS DECIMAL(19,0)) DIV CAST(l + r AS DECIMAL(20,0))")
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_phrases(spark: SparkSession, docs: DataFrame, text: str = "text", language: str = "lang", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    a counts a phrase's occurrences, l and r those of the two parts that it is cut into, n all words of the
    language. A phrase goes if a longer frequent one covers most of its occurrences. A null language is
    'und', null and empty texts have no words, and every repeated row counts.
    """
    marked = shards_of(docs, text, language).withColumn("mark", F.xxhash64(F.monotonically_increasing_id()))
    shards = _store_shards(spark, marked)
    every = shards.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")) \
        .groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("a"))
    totals = shards.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y).alias("n")) \
        .groupBy("lang").agg(F.sum("n").alias("n"))
    words = materialize(spark, every.where(F.col("a") >= min_count), "frequent_words")
    coded = shards.select("lang", "words", "codes", "mark")
    candidates = _candidates(spark, coded, words, min_count, max_words)
    phrases = materialize(spark, _exact_counts(spark, coded, candidates, max_words).where(F.col("a") >= min_count), "phrases")

    known = phrases.unionByName(words.select("lang", F.array("word").alias("phrase"), "a"))
    inner = F.expr("flatten(transform(sequence(2, size(phrase) - 1), n -> "
                   "transform(sequence(1, size(phrase) - n + 1), i -> slice(phrase, i, n))))")
    longer = phrases.where(F.size("phrase") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")) \
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = _scored(phrases, known).join(longer, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("phrase", F.array_join("phrase", " ")).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collocations of each language of the documents table."""
    return mine_phrases(spark, read_table(spark, sf_dir, "documents"))
