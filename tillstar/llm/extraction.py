"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.crf import ChainCrf, LabelledChains, fit_crf
from tillstar.llm.html_blocks import JOINS, parse_page

_BLOCK_SCHEMA = (
    "page long, position long, features array<string>, joined long, main boolean"
)
_DISTINCTIVE_CHARS = 40


def train_extractor(labelled_pages: DataFrame, max_pages: int = 5000) -> ChainCrf:
    """Train the CRF on at most ``max_pages`` distinct (``html``, ``main_text``) pairs.

    Pages are sampled deterministically by hash, skipping those with a null ``main_text``. Raises
    ``ValueError`` if the sample contains no text blocks.
    """
    non_null = labelled_pages.filter("main_text IS NOT NULL")
    pages = non_null.select(
        F.xxhash64("html", "main_text").alias("page"), "html", "main_text"
    )
    sample_keys = pages.select("page").distinct().orderBy("page").limit(max_pages)
    sample = pages.join(F.broadcast(sample_keys), "page").dropDuplicates(["page"])
    blocks = sample.mapInArrow(_label_blocks, _BLOCK_SCHEMA).toArrow()
    if not len(blocks):
        raise ValueError("the labelled pages hold no text to learn from")
    blocks = blocks.sort_by([("page", "ascending"), ("position", "ascending")])
    features = blocks["features"].combine_chunks()
    encoded_features = features.flatten().dictionary_encode()
    chains = LabelledChains(
        positions=blocks["position"].to_numpy(),
        joins=blocks["joined"].to_numpy(),
        labels=blocks["main"].to_numpy().astype(np.int64),
        names=encoded_features.dictionary.to_pylist(),
        items=pc.list_parent_indices(features).to_numpy(),
        codes=encoded_features.indices.to_numpy(),
    )
    return fit_crf(chains, len(JOINS))


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a ``text`` column with the main content extracted from each page's full ``html``.

    Character references are decoded, whitespace is collapsed, and content blocks are joined with
    spaces in page order. Null pages, empty pages and pages with no main content yield an empty
    string. Any existing ``text`` column is overwritten; rows are neither dropped nor merged.
    """

    def extract_page_text(html: str | None) -> str:
        page = parse_page(html)
        return " ".join(compress(page.texts, model.decode(page.features, page.joined)))

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py()) for html in html_batch), pa.string()
        )

    return pages.withColumn("text", extract("html"))


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page_id, html, main_text in zip(*batch.to_pydict().values()):
            page = parse_page(html)
            blocks = zip(
                page.features, page.joined, _align_with_main_text(page.texts, main_text)
            )
            rows += [
                dict(
                    page=page_id,
                    position=index,
                    features=sorted(names),
                    joined=join_type,
                    main=is_main,
                )
                for index, (names, join_type, is_main) in enumerate(blocks)
            ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _align_with_main_text(blocks: list[str], main_text: str) -> Iterator[bool]:
    """Greedily align ``blocks`` with ``main_text``, yielding whether each block matches.

    Long blocks may match anywhere from the cursor onwards; short blocks must match at the cursor.
    """
    reference = f" {' '.join(main_text.split())} "
    cursor = 0
    for block in blocks:
        search_end = (
            len(reference)
            if len(block) >= _DISTINCTIVE_CHARS
            else cursor + len(block) + 2
        )
        match_start = reference.find(f" {block} ", cursor, search_end)
        if match_start >= 0:
            cursor = match_start + len(block) + 1
        yield match_start >= 0
