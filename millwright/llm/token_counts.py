"""Compute exact byte-level BPE token counts, vectorizing merges across all pre-tokens in a batch."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from millwright.llm.arrays import split_batches_by_size
from millwright.llm.documents import text_or_empty
from millwright.llm.encoders import MergingEncoder, make_worker_encoder_factory


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` columns without a shuffle.

    Counts match the `tokenizers` library for the given JSON file, with no special tokens added and no truncation or
    padding. A special token appearing in the text counts as one token. Null text is treated as empty and has zero
    tokens. Only `text` is read, always in full, so null ids and duplicate rows get no special handling. Other columns
    pass through, and empty input produces empty output.
    """
    get_encoder = make_worker_encoder_factory(
        docs.sparkSession, MergingEncoder, tokenizer_file
    )

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        counts = [
            get_encoder().counts(batch["text"])
            for batch in split_batches_by_size([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate(counts) if counts else [], pa.int64())

    text = text_or_empty()
    counted = docs.withColumns(
        {
            "n_bytes": octet_length(text).cast("bigint"),
            "n_tokens": count_tokens_udf(text),
        }
    )
    return counted.withColumn("over_limit", col("n_tokens") > limit)
