"""Strict XML parsing.

Spark's built-in functions are unsuitable for columns that may contain malformed XML: `xpath` fails
the job on the first invalid value, and `from_xml` trims text and accepts some truncated documents.
"""

from __future__ import annotations

from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_elements(document: Column, text_depth: int = 0) -> Column:
    """Parse XML into an array of `(path, depth, text)` structs, one per element in document order.

    Return null unless the input is a single well-formed document with no DOCTYPE declaration, which
    also prevents entity-expansion attacks. `text` is all the character data inside an element. It is
    populated for leaf elements, and for non-root parent elements down to `text_depth`.
    """

    # Nested so that it is pickled by value and executors do not need the package installed.
    def parse_batch(documents):
        paths, depths, texts = [], [], []
        element_stack, text_chunks = [], []

        def handle_start(name, _attributes):
            paths.append(
                f"{paths[element_stack[-1][0]] if element_stack else ''}/{name}"
            )
            element_stack.append((len(texts), len(text_chunks)))
            depths.append(len(element_stack))
            texts.append(None)

        def handle_end(_name):
            index, chunk_offset = element_stack.pop()
            if index == len(texts) - 1 or 1 < depths[index] <= text_depth:
                texts[index] = "".join(text_chunks[chunk_offset:])

        def reject_doctype(*_declaration):
            raise expat.ExpatError("document type declaration")

        def try_parse(text):
            parser = expat.ParserCreate()
            parser.StartElementHandler, parser.EndElementHandler = (
                handle_start,
                handle_end,
            )
            parser.CharacterDataHandler, parser.StartDoctypeDeclHandler = (
                text_chunks.append,
                reject_doctype,
            )
            element_stack.clear()
            text_chunks.clear()
            try:
                parser.Parse(text, True)
            except expat.ExpatError:
                return False
            return True

        offsets = []
        for text in documents.to_pylist():
            offset = len(paths)
            if text and try_parse(text):
                offsets.append(offset)
            else:
                offsets.append(None)
                del paths[offset:], depths[offset:], texts[offset:]
        fields = [
            pa.array(paths, pa.string()),
            pa.array(depths, pa.int32()),
            pa.array(texts, pa.string()),
        ]
        elements = pa.StructArray.from_arrays(fields, ["path", "depth", "text"])
        return pa.ListArray.from_arrays(
            pa.array([*offsets, len(paths)], pa.int32()), elements
        )

    parse_udf = F.arrow_udf(
        parse_batch, "array<struct<path:string,depth:int,text:string>>"
    )
    # Mark as nondeterministic, or the optimizer inlines the UDF into downstream filters and parses each value twice.
    return parse_udf.asNondeterministic()(document)


def elements_at(elements: Column, path: str) -> Column:
    """Return the parsed elements that exactly match `path`, such as `/contact/phone`."""
    return F.filter(elements, lambda element: element["path"] == path)


def first_text(elements: Column, path: str) -> Column:
    """Return the text of the first element at `path`, or null if there is none."""
    return F.get(elements_at(elements, path), 0)["text"]
