"""Digests of whole groups whose rows stream by in order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def digests(df: DataFrame, key: str, piece: str, separator: str, name: str) -> DataFrame:
    """SHA-256 of every group's ``piece`` texts joined by ``separator``: ``key, <name>``.

    A group's rows must lie together in one partition, in order. They are hashed as they stream by, so a group may be
    larger than memory. Keys and pieces must not be null.
    """

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_key, state = None, None
        for batch in batches:
            keys, pieces = batch[key].to_numpy(), batch[piece].to_numpy()
            done = []
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)] if len(keys) else [0]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                text = separator.join(pieces[a:b]).encode("utf-8", "surrogatepass")
                if state is not None and keys[a] == open_key:
                    state.update(separator.encode() + text)
                    continue
                if state is not None:
                    done.append((open_key, state.hexdigest()))
                open_key, state = keys[a], hashlib.sha256(text)
            yield pd.DataFrame(done, columns=[key, name])
        if state is not None:
            yield pd.DataFrame([(open_key, state.hexdigest())], columns=[key, name])

    return df.select(key, piece).mapInPandas(work, f"{key} {df.schema[key].dataType.simpleString()}, {name} string")
