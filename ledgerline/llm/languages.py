"""Language identification by compression.

Each language has a dictionary: raw sample text that zstandard may refer to.  A
text is compressed once with each dictionary, and the language whose dictionary
gives the smallest result wins.

A text in a language without a dictionary has a winner too, but a narrow one.  How
narrow is found out with labelled texts, by leaving their own language out.  Such
margins grow with the root of a text's length, so the least one does as well.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import column_function, with_fields

#: Bounds of the sample that the dictionaries are made of: documents for each
#: language, characters of each, and bytes of the dictionary.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARACTERS = 4_000
DICTIONARY_BYTES = 100_000
MOST_LANGUAGES = 500

LEVEL = 7
#: Of so many sample texts one is kept from the dictionaries that margins are tried with.
TRIED = 5
#: Texts times dictionaries that margins are tried with at most.
MOST_TRIALS = 20_000
#: Between two languages none can be left out; then this part of the usual margin is needed.
PART_OF_USUAL = 0.25
#: Of the labelled texts that margins are tried with, so many may count as unreliable.
MOST_LOST = 0.01
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class Languages:
    """Dictionaries by language, the most frequent language first.

    ``least_margin`` is in bytes for the root of a text's bytes.
    """

    dictionaries: dict[str, bytes]
    least_margin: float = 0.0


def _dictionary(parts: list[bytes]) -> bytes:
    # an even share of each text keeps one long text from filling the dictionary
    share_bytes = max(64, DICTIONARY_BYTES // len(parts))
    even = b"\n".join(p[:share_bytes] for p in parts)
    rest = b"\n".join(p[share_bytes:] for p in parts)
    return (rest + b"\n" + even)[-DICTIONARY_BYTES:]


def _least_margin(samples: dict[str, list[bytes]]) -> float:
    """The margin that best tells texts of known languages from those of others.

    It never rejects more than ``MOST_LOST`` of the texts of known languages.
    """
    if len(samples) < 2:
        return 0.0
    distinct = {k: list(dict.fromkeys(parts)) for k, parts in samples.items()}
    tried = [(k, raw) for k, parts in distinct.items() for raw in parts[TRIED - 1 :: TRIED] if raw]
    learnt = {
        k: _dictionary([raw for i, raw in enumerate(parts) if i % TRIED != TRIED - 1])
        for k, parts in distinct.items()
    }
    compress = dict(zip(learnt, _compressors(learnt)))
    own, left_out = [], []
    for name, raw in tried[:: max(1, math.ceil(len(tried) * len(learnt) / MOST_TRIALS))]:
        size = {k: len(c(raw)) for k, c in compress.items()}
        others = sorted(n for k, n in size.items() if k != name)
        own.append((others[0] - size[name]) / math.sqrt(len(raw)))
        if len(others) > 1:
            left_out.append((others[1] - others[0]) / math.sqrt(len(raw)))
    if not own:
        return 0.0
    bound = float(np.quantile(own, MOST_LOST))
    if not left_out:
        return max(0.0, min(bound, PART_OF_USUAL * float(np.median(own))))
    cuts = np.unique(own + left_out)
    lost = np.searchsorted(np.sort(own), cuts) / len(own)
    passed = 1 - np.searchsorted(np.sort(left_out), cuts) / len(left_out)
    at = int(np.argmin(lost + passed))
    return max(0.0, min(bound, float(cuts[max(0, at - 1)] + cuts[at]) / 2))


def learn_languages(df: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> Languages:
    """Make the dictionaries and the least margin from labelled rows.

    Rows without text or language are left out.  The sample is drawn by the
    hash of ``key``, so it is the same in every run.
    """
    labelled = df.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).count().limit(MOST_LANGUAGES + 1).collect()}
    if len(counts) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages; is {lang} a language column?")
    share = F.create_map(
        *[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE_DOCUMENTS / n))]
    ) if counts else F.lit(None)
    drawn = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) / 1_000_000
    rows = (
        labelled.where(drawn < share[F.col(lang)])
        .select(lang, F.substring(text, 1, SAMPLE_CHARACTERS))
        .limit(2 * SAMPLE_DOCUMENTS * len(counts))
        .collect()
        if counts
        else []
    )
    samples: dict[str, list[bytes]] = {}
    for name, value in sorted(rows):
        samples.setdefault(name, []).append(value.encode())
    order = sorted(samples, key=lambda k: (-counts[k], k))
    return Languages({k: _dictionary(samples[k]) for k in order}, _least_margin(samples))


def _compressors(dictionaries: dict[str, bytes]) -> list[Callable[[bytes], bytes]]:
    import zstandard

    return [
        zstandard.ZstdCompressor(
            level=LEVEL,
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            write_content_size=False,
            write_checksum=False,
        ).compress
        for d in dictionaries.values()
    ]


def _classifier(languages: Languages):
    compressors = _compressors(languages.dictionaries)
    names = list(languages.dictionaries)

    def classify(value: str | None) -> dict:
        if not value or not names or not _LETTER.search(value):
            return {"lang_pred": UNDETERMINED, "score": 0.0, "margin": 0, "reliable": False}
        raw = value.encode()
        sizes = [len(c(raw)) for c in compressors]
        best = min(sizes)
        at = sizes.index(best)
        others = [s - best for i, s in enumerate(sizes) if i != at]
        margin = min(others, default=len(raw))
        return {
            "lang_pred": names[at],
            "score": 1 / (1 + sum(2.0 ** -min(s, 64) for s in others)),
            "margin": margin,
            "reliable": margin >= max(1, languages.least_margin * math.sqrt(len(raw))),
        }

    return classify


def identify_language(df: DataFrame, languages: Languages, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``margin`` (bytes) and ``reliable``.

    Texts that are null or have no letter are ``und`` with score 0.  Between
    equal sizes the language with more labelled rows wins.  Rows with a margin
    that texts in unknown languages have too aren't reliable.  Columns of the same names are replaced; all rows stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(languages)
    classify = column_function(
        "struct<lang_pred:string,score:double,margin:long,reliable:boolean>",
        lambda: _classifier(shared.value),
    )
    return with_fields(df, classify(F.col(text)), ["lang_pred", "score", "margin", "reliable"])


def held_out(key: Column) -> Column:
    """True for the fifth of the rows that nothing is learnt from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 5 == 0
