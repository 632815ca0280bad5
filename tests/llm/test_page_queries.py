"""Tests for the web page queries."""

import hashlib
import re
from base64 import b32encode
from html import unescape

import pyarrow.parquet as pq
import pytest

from spendsift.llm import queries
from spendsift.llm.main_text import LAYOUT_PAGES
from spendsift.llm.page_layouts import generate_labelled_pages
from spendsift.sources.small import literal_table
from tests.builders import collect_tuples
from tests.llm.hand_written_pages import PAGES as HAND_WRITTEN


def read_pages(dataset) -> list[dict]:
    return pq.read_table(f"{dataset.data_dir}/pages.parquet").to_pylist()


def write_pages_dir(spark, tmp_path, htmls) -> str:
    rows = [(n, None, html) for n, html in enumerate(htmls)]
    pages = literal_table(spark, rows, "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    return str(tmp_path)


def test_archive_round_trip_preserves_all_pages(spark, sample):
    dataset, expected = sample("sf0.01"), []
    pages = sorted(read_pages(dataset), key=lambda page: page["page_id"])
    last_id_by_html = {page["html"]: page["page_id"] for page in pages}
    for page in pages:
        payload = page["html"].encode()
        original_id = last_id_by_html[page["html"]]
        record_fields = (
            ("response", None)
            if original_id == page["page_id"]
            else ("revisit", original_id)
        )
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, *record_fields))
    assert (
        collect_tuples(queries.archive_round_trip(spark, dataset.data_dir)) == expected
    )


def test_main_text_of_sample_pages_matches_article_element(spark, sample):
    dataset, expected = sample("sf0.1"), []
    for page in read_pages(dataset):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_tuples(queries.page_main_texts(spark, dataset.data_dir)) == sorted(
        expected
    )


def test_main_text_extraction_generalizes_to_unseen_layouts(spark, tmp_path):
    htmls, texts = zip(*generate_labelled_pages(500, first_seed=LAYOUT_PAGES))
    data_dir = write_pages_dir(spark, tmp_path, [*htmls, *HAND_WRITTEN])
    extracted = [
        text
        for _, text in collect_tuples(
            queries.page_main_texts(spark, data_dir), "page_id", "text"
        )
    ]
    assert sum(a == b for a, b in zip(extracted, texts)) > 0.85 * len(texts)
    for html, text in zip(HAND_WRITTEN, extracted[len(texts) :], strict=True):
        assert len(text.splitlines()) == text.count("KEEP") == html.count("KEEP")
        assert "DROP" not in text


@pytest.mark.parametrize("query", [queries.archive_round_trip, queries.page_main_texts])
def test_empty_pages_table(spark, tmp_path, query):
    assert query(spark, write_pages_dir(spark, tmp_path, [])).count() == 0
