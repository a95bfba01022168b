"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from functools import reduce
from html.parser import HTMLParser
from itertools import batched
from urllib.parse import urlsplit

import numpy as np

from tests.llm.support import in_order


def find_benchmark_hits(docs, items):
    """Return ``doc_id, n_words, n_hit, item_ids`` per document by looking up every n-gram of up to ten words."""
    ngram_index = defaultdict(set)
    for item_id, item_words in ((item_id, _words(text)) for item_id, text in items):
        for start in range(max(len(item_words) - 9, 1)):
            ngram_index[item_words[start : start + 10]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index if ngram}
    rows = []
    for doc_id, text in docs:
        words, hit_positions, matched_ids = _words(text), set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            if item_ids := ngram_index.get(words[start : start + length]):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(str(item_id) for item_id in matched_ids - {None}),
            )
        )
    return in_order(rows)


def find_nearest_neighbours(rows, query_ids, k):
    """Return ``query_id, rank, vec_id, score`` for each query's exact top ``k`` neighbours by inner product."""
    vectors, expected = dict(rows), []
    for query_id in sorted(query_ids):
        query = vectors[query_id]
        candidates = {
            i: vector
            for i, vector in vectors.items()
            if i != query_id and len(vector) == len(query)
        }
        ranked = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in candidates.items()
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return expected


def _words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_from_proof(row, proof):
    return reduce(
        lambda node, siblings: sha256(siblings[0], node, siblings[1]),
        proof,
        hash_leaf(row),
    )


def build_merkle_proofs(rows, arity):
    """Return the Merkle root and each distinct leaf's subroot and first proof. Rows must start with ID and source."""
    leaves_by_source = defaultdict(list)
    for source, _, leaf in in_order((row[1], row[0], hash_leaf(row)) for row in rows):
        leaves_by_source[source].append(leaf)
    trees = [_build_tree_levels(leaves, arity) for leaves in leaves_by_source.values()]
    top_tree = _build_tree_levels([tree[-1][0] for tree in trees], arity)
    proofs = {}
    for tree_idx, tree in enumerate(trees):
        for leaf_idx, leaf in enumerate(tree[0]):
            proofs.setdefault(
                leaf,
                (
                    tree[-1][0],
                    _get_proof_siblings(tree, leaf_idx, arity)
                    + _get_proof_siblings(top_tree, tree_idx, arity),
                ),
            )
    return top_tree[-1][0], proofs


def _build_tree_levels(nodes, arity):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha256(*children) for children in batched(levels[-1], arity)])
    return levels


def _get_proof_siblings(levels, node_idx, arity):
    steps = []
    for nodes in levels[:-1]:
        group_start = node_idx - node_idx % arity
        steps.append(
            (
                "".join(nodes[group_start:node_idx]),
                "".join(nodes[node_idx + 1 : group_start + arity]),
            )
        )
        node_idx //= arity
    return steps


def remove_boilerplate(pages):
    """Return ``page_id, host, n_lines, n_dropped, text`` per cleaned page, using the standard library's HTML parser."""
    parsed_pages = [
        (page_id, urlsplit(url).netloc.lower(), _VisibleTextParser.lines(html))
        for page_id, url, html in pages
    ]
    pages_per_host = Counter(host for _, host, _ in parsed_pages)
    doc_freq = Counter(
        (host, line) for _, host, lines in parsed_pages for line in set(lines)
    )
    rows = []
    for page_id, host, lines in parsed_pages:
        content_lines = [
            line
            for line in lines
            if doc_freq[host, line] < 2
            or doc_freq[host, line] / pages_per_host[host] <= 0.3
        ]
        rows.append(
            (
                page_id,
                host,
                len(lines),
                len(lines) - len(content_lines),
                "\n".join(content_lines),
            )
        )
    return in_order(rows)


class _VisibleTextParser(HTMLParser):
    _INLINE = frozenset({"a", "b", "code", "em", "i", "img", "span", "strong"})
    text, is_hidden = "", False

    @classmethod
    def lines(cls, html):
        parser = cls()
        parser.feed(html)
        parser.close()
        return [
            line
            for line in (line.strip(" \t\r") for line in parser.text.split("\n"))
            if line
        ]

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        self.is_hidden = tag in ("script", "style")

    def handle_endtag(self, tag):
        self.text, self.is_hidden = self.text + "\n" * (tag not in self._INLINE), False

    def handle_data(self, data):
        self.text += "" if self.is_hidden else data
