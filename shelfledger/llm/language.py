"""Compression-based language identification.

Each language has a zstandard dictionary made of raw sample text. A text compresses best with the
dictionary whose words it shares. If a second language compresses it almost as well, the text is too
short, mixed-language or not prose, and it is rejected.
"""

import string
from collections.abc import Iterator, Mapping
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    desc,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from shelfledger.llm.batches import prepare_session
from shelfledger.operators.ranking import top_n_per_group

UNDETERMINED = "und"
MIN_MARGIN = 0.005

_COMPRESSION_LEVEL = 5
# A long text would act as its own dictionary, so each window is compressed independently.
_WINDOW_BYTES = 4096
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def fit_dictionaries(
    labelled_docs: DataFrame,
    samples_per_language: int = 512,
    sample_chars: int = 512,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang``, ordered by descending row count.

    Each holds the middle ``sample_chars`` characters of at most ``samples_per_language`` texts,
    sampled by a hash of ``doc_id`` and ``text``. Rows with no label or no letters are ignored, and
    duplicate rows count once. Raises ``ValueError`` if there are more than ``max_languages`` labels.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    languages_by_count = (
        valid_docs.groupBy("lang").count().orderBy(desc("count"), "lang")
    )
    counts = dict(languages_by_count.take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError(f"The rows have more than {max_languages} different labels.")
    if not counts:
        return {}

    language_row_count = create_map(*map(lit, chain(*counts.items())))[col("lang")]
    excerpt_start = greatest(lit(1), ((length("text") - sample_chars) / 2).cast("int"))
    hash_bucket = pmod(xxhash64("doc_id", "text"), language_row_count)
    candidates = (
        valid_docs.filter(hash_bucket < 2 * samples_per_language)
        .select("lang", substring("text", excerpt_start, sample_chars).alias("excerpt"))
        .distinct()
    )
    sample = top_n_per_group(
        candidates, ["lang"], [xxhash64("excerpt")], samples_per_language
    )
    excerpts = {language: [] for language in counts}
    for row in sorted(sample.collect(), key=lambda row: row.place):
        excerpts[row.lang].append(row.excerpt)
    return {
        language: _normalise(" ".join(texts))
        for language, texts in excerpts.items()
        if texts
    }


def predict_language(
    spark: SparkSession,
    text: Column,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``rejected``, based only on the full text.

    The score is the best language's relative reduction in compressed size over the second best, or 1
    if there is only one language. A score below ``min_margin`` is rejected. A tie goes to the earlier
    dictionary and scores 0. A text that is null or has no letters is labelled 'und' and rejected, as
    is every text when there are no dictionaries.
    """
    prepare_session(spark)
    broadcast_dicts = spark.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dicts.value.items()
        }
        for texts in batches:
            predictions = [
                _classify_text(value.as_py(), compressors, min_margin)
                for value in texts
            ]
            yield pa.array(predictions, _PREDICTION_TYPE)

    return classify(text)


def filter_by_language_confidence(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows whose ``text`` is rejected by ``predict_language``, preserving all columns."""
    prediction = predict_language(
        docs.sparkSession, col("text"), dictionaries, min_margin
    )
    return docs.filter(~prediction["rejected"])


def _classify_text(
    text: str | None,
    compressors: Mapping[str, zstandard.ZstdCompressor],
    min_margin: float,
) -> tuple[str, float, bool]:
    if not (compressors and text and any(map(str.isalpha, text))):
        return UNDETERMINED, 0.0, True
    content = _normalise(text)
    windows = [
        content[start : start + _WINDOW_BYTES]
        for start in range(0, len(content), _WINDOW_BYTES)
    ]
    sizes = {
        language: sum(map(len, map(compressor.compress, windows)))
        for language, compressor in compressors.items()
    }
    best, *others = sorted(sizes, key=sizes.get)
    margin = 1 - sizes[best] / sizes[others[0]] if others else 1.0
    return best, margin, margin < min_margin


def _normalise(text: str) -> bytes:
    """Lowercase the text and strip ASCII digits and punctuation, which carry no language signal."""
    return f" {text.lower()} ".encode().translate(
        _WHITESPACE_TO_SPACE, _DIGITS_AND_PUNCTUATION
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Allow short matches, since individual words identify the language.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        min_match=4,
        write_content_size=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
