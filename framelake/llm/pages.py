"""Main text of web pages: every text block is labelled in the context of its whole page."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.llm.block_model import labelled, trained
from framelake.llm.html_blocks import blocks, features
from framelake.sources.tables import table

PAGES_AT_ONCE = 256


def extract(pages: DataFrame, least: float = 0.5) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (page_id, url, html).

    The text holds the blocks that reach the probability ``least``, in page order, one per line. Null
    or empty pages have an empty text; repeated rows are kept; other columns are ignored.
    """
    weights = trained()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                found = [blocks(page or "") for page in part["html"].to_pylist()]
                chances = labelled(weights, [features(page) for page in found])
                texts = ["\n".join(b.text for b, p in zip(page, c) if p >= least) for page, c in zip(found, chances)]
                lengths = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(per_batch, "page_id bigint, url string, text string, n_chars bigint")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract(table(spark, data_dir, "pages"))
