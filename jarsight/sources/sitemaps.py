"""Page URLs listed in stored sitemap documents.

Sitemaps are parsed with the standard library's XML parser inside
``mapInPandas``: each Spark task parses the documents of its partition in
Arrow batches, so well-formedness, namespaces and entities follow the XML
rules exactly.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The parser runs inside Spark tasks; ship this module's code with each task
# so that executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SITEMAP_NS = "http://www.sitemaps.org/schemas/sitemap/0.9"
SITEMAP_URL_SCHEMA = "doc_id bigint, pos int, url string"


def sitemap_entries(body: str | None, any_depth: bool = False) -> list[str]:
    """The trimmed, non-empty ``url/loc`` texts of a sitemap 0.9 url set, in order.

    Malformed XML, another root element or a missing namespace gives none;
    sitemap indexes are not followed. With ``any_depth``, every ``url`` of the
    namespace counts, wherever it stands and whatever the root element is.
    """
    if body is None:
        return []
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return []
    if not any_depth and root.tag != f"{{{SITEMAP_NS}}}urlset":
        return []
    find = root.iter if any_depth else root.findall
    urls = []
    for url in find(f"{{{SITEMAP_NS}}}url"):
        loc = url.find(f"{{{SITEMAP_NS}}}loc")
        text = (loc.text or "").strip() if loc is not None else ""
        if text:
            urls.append(text)
    return urls


def _parse_batches(batches, any_depth: bool = False):
    for batch in batches:
        ids, positions, urls = [], [], []
        for doc_id, body in zip(batch["doc_id"], batch["body"]):
            for pos, url in enumerate(sitemap_entries(body, any_depth)):
                ids.append(doc_id)
                positions.append(pos)
                urls.append(url)
        yield pd.DataFrame({"doc_id": pd.Series(ids, dtype="int64"), "pos": pd.Series(positions, dtype="int32"), "url": urls})


def sitemap_urls(docs: DataFrame, any_depth: bool = False) -> DataFrame:
    """One row per listed page URL of each stored sitemap, ``pos`` from 0 in document order."""
    xml_docs = docs.where(F.col("content_type") == "application/xml").select("doc_id", "body")
    return xml_docs.mapInPandas(lambda batches: _parse_batches(batches, any_depth), SITEMAP_URL_SCHEMA)
