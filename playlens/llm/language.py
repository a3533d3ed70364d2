"""Language identification by compression against per-language dictionaries."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Texts are compressed in blocks of so many UTF-8 bytes: within a short block the dictionary
#: decides the size, in a long one the text would mostly repeat itself.
BLOCK_BYTES = 2048
#: Relative margins below this are settled word by word.
NEAR_TIE = 0.03
#: Labelled texts whose hash, as a number from 0 to 1, is larger are kept out of the dictionaries.
LEARNT_SHARE = 0.9
WORD = re.compile(r"[^\W\d_]+")
#: Put before a single word: blocks that gain nothing at all would be stored as they are.
FILLER = bytes(48)


def hash_unit(text: str) -> Column:
    """A text's hash as a number from 0 to 1."""
    return F.xxhash64(text) / F.lit(2.0**64) + 0.5


def learnt_texts(known: DataFrame, counts: dict[str, int], text: str, lang: str, texts_per_language: int, bytes_per_text: int) -> DataFrame:
    """``lang, texts``: the hashes and extracts of the texts that make each language's dictionary, by hash."""
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 4 * texts_per_language / n))])
    start = F.pmod(F.xxhash64(text, F.lit(1)), F.greatest(F.length(text) - bytes_per_text, F.lit(0)) + 1).cast("int") + 1
    return (known.where(hash_unit(text) < F.least(share[F.col(lang)], F.lit(LEARNT_SHARE)))
            .groupBy(lang, F.xxhash64(text).alias("order")).agg(F.min(F.substring(F.col(text), start, F.lit(bytes_per_text))).alias("t"))
            .groupBy(lang).agg(F.sort_array(F.collect_list(F.struct("order", "t"))).alias("all"))
            .select(lang, F.slice("all", 1, texts_per_language).alias("texts")))


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       texts_per_language: int = 400, bytes_per_text: int = 600) -> dict[str, bytes]:
    """One raw-content dictionary per language, from a bounded sample of labelled texts.

    The sample is at most about ``texts_per_language`` texts of each language, chosen by a hash
    of their content so that repeated texts count once, and ``bytes_per_text`` characters of each, from a
    place that the hash picks. The most frequent language comes first. Rows without a language or text are not used. The number of
    languages is taken to be small (thousands at most).
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not counts:
        return {}
    picked = learnt_texts(known, counts, text, lang, texts_per_language, bytes_per_text).select(lang, "texts.t")
    texts = {r[0]: " ".join(r[1]).lower().encode("utf-8", "replace") for r in picked.collect()}
    return {k: texts[k] for k in sorted(texts, key=lambda k: (-counts[k], k))}


class CompressionClassifier:
    """Chooses the language whose dictionary makes a text smallest."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 3):
        self.languages = list(dictionaries)
        self.coders = []
        for name in self.languages:
            d = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=level)
            self.coders.append(zstandard.ZstdCompressor(
                level=level, dict_data=d, write_checksum=False, write_content_size=False, write_dict_id=False))

    def sizes(self, pieces: list[bytes]) -> list[int]:
        """Total compressed bytes of the pieces under each language."""
        return [sum(len(c.compress(p)) for p in pieces) for c in self.coders]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the margin: how much smaller it is than the next, from 0 to 1.

        A near tie, as in texts of a few words or one word over and over, is decided by
        compressing each distinct word alone, which tells apart what whole blocks round off;
        an exact tie goes to the language that comes first in the dictionaries.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        data = text.lower().encode("utf-8", "replace")
        sizes = self.sizes([data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)])
        best, second = sorted(sizes)[:2]
        if second - best < NEAR_TIE * second:
            words = self.sizes([FILLER + f" {w} ".encode() for w in dict.fromkeys(WORD.findall(text.lower()))])
            sizes = [s / second + w / min(words) for s, w in zip(sizes, words)]
            best, second = sorted(sizes)[:2]
        return self.languages[sizes.index(best)], (second - best) / second


def learn_margin(labelled: DataFrame, dictionaries: dict[str, bytes], text: str = "text", lang: str = "lang",
                 texts_per_language: int = 400, kept: float = 0.995) -> float:
    """The margin that a share of ``kept`` of the rightly identified texts reach.

    It is measured on every labelled text that no dictionary is learnt from; ``texts_per_language`` must be that of the
    dictionaries. Repeated texts count once. Texts in a language that was not learnt mostly have a smaller margin. Without
    such texts it is 0.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not counts:
        return 0.0
    # Dictionaries take the texts with the smallest hashes; their extracts are not needed here.
    learnt = learnt_texts(known, counts, text, lang, texts_per_language, 0)
    last = {r[0]: r[1] for r in learnt.select(lang, F.array_max("texts.order")).collect()}
    after = F.create_map(*[F.lit(x) for k in counts for x in (k, last.get(k, -1 << 63))])
    apart = known.where(F.xxhash64(text) > after[F.col(lang)]).select(F.xxhash64(text).alias("hash"), text, lang)
    right = identify_language(apart, dictionaries, text, min_margin=0.0).where(F.col("lang_pred") == F.col(lang))
    return right.select("hash", lang, "lang_score").distinct().agg(F.percentile_approx("lang_score", 1 - kept)).first()[0] or 0.0


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
                      min_margin: float = 0.005) -> DataFrame:
    """Adds ``lang_pred``, ``lang_score`` and ``lang_rejected`` to every row.

    The whole text is compressed with every dictionary. ``lang_score`` is the relative margin
    between the best and second-best language. A text with a margin below ``min_margin``, a null text
    and a text without letters are rejected; the last two are ``und``. Columns of those names in
    the input are replaced. An empty table gives an empty result.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_rejected")
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.arrow_udf("struct<lang_pred: string, lang_score: double, lang_rejected: boolean>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = CompressionClassifier(shared.value)
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays([
                pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                pa.array([f[0] == UNKNOWN or f[1] < min_margin for f in found], pa.bool_()),
            ], ["lang_pred", "lang_score", "lang_rejected"])

    return docs.withColumn("_language", classify(F.col(text))).select(*docs.columns, "_language.*")
