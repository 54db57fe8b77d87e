"""Running batch functions over id and text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotidy.llm.text_arrays import CHUNK_CHARS, chunks


def keyed_text(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *keep: str) -> DataFrame:
    """Only ``doc_id`` and ``text`` (null read as empty), and the columns in ``keep``; clashing extras are gone."""
    return df.select(df[id_col].alias("doc_id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"), *(df[c] for c in keep))


def map_texts(df: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str, max_chars: int = CHUNK_CHARS) -> DataFrame:
    """Apply ``work`` to frames of whole rows holding about ``max_chars`` characters of ``text`` each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, stop in chunks(batch["text"].tolist(), max_chars):
                yield work(batch.iloc[start:stop])

    return df.mapInPandas(run, schema)
