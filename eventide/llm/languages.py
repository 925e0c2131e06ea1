"""The language of a text, by how well it compresses with samples of each language."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import ship_package

#: A language is learned from this many slices of different texts, of so many characters each.
SAMPLE_SLICES, SLICE_CHARS = 160, 500

#: Texts are compressed in blocks of this many bytes, so that the samples matter to the end of long ones.
BLOCK_BYTES = 4096

LEVEL = 6

#: A language is not accepted if the second best needs less than this share more.
NARROW = 0.005

UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_of(text: str) -> bytes:
    """The lower-case words of a text, as what differs between languages."""
    return _NOT_LETTERS.sub(" ", text.lower()).encode()


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Sample text of each language, for use as a compression dictionary.

    Of every language the ``SAMPLE_SLICES`` different slices with the smallest
    hashes are taken, one from anywhere in each text, which bounds what the
    driver gets to about 80,000 characters a language.  Rows without text or
    language are not used.
    """
    text, mixed = F.col(text_col), F.xxhash64(text_col)
    begin = 1 + F.pmod(mixed, F.greatest(F.lit(1), F.length(text) - SLICE_CHARS)).cast("int")
    known = (docs.where(text.isNotNull() & F.col(lang_col).isNotNull())
             .select(F.col(lang_col).alias("lang"), mixed.alias("mixed"),
                     F.substring(text, begin, F.lit(SLICE_CHARS)).alias("slice")))
    # Hashes alone are ranked, each once, so that a text with countless copies fills no task.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("mixed"))
    last = (known.select("lang", "mixed").distinct().withColumn("place", place).where(F.col("place") <= SAMPLE_SLICES)
            .groupBy("lang").agg(F.max("mixed").alias("last")))
    first = (known.join(F.broadcast(last), "lang")  # one row for each language
             .where("mixed <= last").select("lang", "slice").distinct())
    samples: dict[str, list[bytes]] = {}
    for row in first.orderBy("lang", "slice").collect():
        samples.setdefault(row["lang"], []).append(letters_of(row["slice"]))
    return {lang: b" ".join(parts) for lang, parts in samples.items() if any(p.strip() for p in parts)}


class Compressors:
    """One compressor for each language, with its samples as raw content."""

    def __init__(self, samples: dict[str, bytes]):
        self.by_lang = {}
        for lang, sample in sorted(samples.items()):
            content = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.by_lang[lang] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of smallest size, and the share that the second best needs more."""
        if not self.by_lang or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = letters_of(text)
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self.by_lang.items())
        return sizes[0][1], 1.0 if len(sizes) == 1 else 1 - sizes[0][0] / sizes[1][0]


def language(spark: SparkSession, text: Column, samples: dict[str, bytes]) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for whole texts.

    Null texts and those without any letter are ``und`` with score 0.  Equal
    sizes go to the language first in text order, also with score 0.
    """
    ship_package(spark)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = Compressors(samples)
        for texts in batches:
            langs, scores = zip(*map(compressors.predict, texts.to_pylist())) if len(texts) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang", "score"])

    return predict(text)


def keep_clear_languages(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text",
                         narrow: float = NARROW) -> DataFrame:
    """The documents whose language is clear, all columns kept.

    Each row is judged alone, so repeated rows stay or go together.  An empty table stays empty.
    """
    found = language(docs.sparkSession, F.col(text_col), samples)
    judged = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return judged.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= narrow)).select("row.*")
