"""Tests comparing chain traversal, graph algorithms and fuzzy matching to brute-force results."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from feedweir.operators import fuzzy
from feedweir.operators.chains import traverse_chains
from feedweir.operators.fuzzy import find_closest_match
from feedweir.operators.graphs import connected_components, page_rank
from feedweir.plans.listings.addresses import orphan_note_relink
from tests.support import create_df, stored_rows, collect_sorted_tuples
from tests.unruly import write_edge_case_tables

BLOCKING_SCHEMA = "n int, text string"


def test_traverse_chains_handles_dead_ends_cycles_merges_and_missing_start(spark):
    rng = random.Random(1)
    chains = [{n: n + 1 for n in range(size)} for size in (1, 2, 4, 5, 16, 17, 5000)]
    chains += [{0: 0}, {0: 1, 1: None, 2: 1, 3: 3}, {1: 2, 2: 3, 3: 4, 4: 1}]
    chains += [{n: rng.randrange(14) for n in range(12)} for _ in range(15)]
    rows, expected = [], []
    for key, successors in enumerate(chains):
        steps, node = {}, 0
        while node in successors and node not in steps:
            steps[node], node = len(steps) + 1, successors[node]
        for node, successor in successors.items():
            rows.append((key, node, successor, node == 0))
            expected.append((key, node, steps.get(node), successor in successors))
    rng.shuffle(rows)
    links_df = create_df(
        spark, rows, "key int, node int, successor int, is_start boolean"
    )
    traversed_df = traverse_chains(links_df, "key")
    assert (
        collect_sorted_tuples(traversed_df, "key", "node", "step", "leads_on")
        == expected
    )


def generate_edges():
    """Return edges and adjacency sets: chain, hub, random pairs, self-loop, reversed edge, null."""
    rng = random.Random(2)
    chain = [(n, n + 1) for n in range(80)]
    hub = [(100, n) for n in range(101, 140)]
    pairs = [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    edges = [*chain, *hub, *pairs, (500, 500), (1, 0), (None, 3)]
    neighbours = defaultdict(set)
    for a, b in edges:
        if a is not None and a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    return edges, neighbours


def test_connected_components(spark):
    edges, neighbours = generate_edges()

    def find_reachable(node):
        visited = {node}
        while (
            frontier := set().union(*(neighbours[member] for member in visited))
            - visited
        ):
            visited |= frontier
        return frozenset(visited)

    edges_df = create_df(spark, edges, "a int, b int")
    node_labels = collect_sorted_tuples(connected_components(edges_df))
    components = {
        frozenset(n for n, c in node_labels if c == label) for _, label in node_labels
    }
    assert [node for node, _ in node_labels] == sorted(neighbours)
    assert components == set(map(find_reachable, neighbours))


def test_page_rank(spark, either_way):
    edges, neighbours = generate_edges()
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(7):
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(scores[n] / len(neighbours[n]) for n in adjacent)
            for node, adjacent in neighbours.items()
        }
    assert collect_sorted_tuples(
        page_rank(create_df(spark, edges, "a int, b int"), 7)
    ) == [
        (node, len(neighbours[node]), pytest.approx(scores[node], 1e-12))
        for node in sorted(scores)
    ]


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, x in enumerate(left, 1):
        row = [i]
        for j, y in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def nearest(text, candidates):
    eligible = [c for c in candidates if abs(len(c.lower()) - len(text.lower())) <= 2]
    best = min(
        ((edit_distance(text.lower(), c.lower()), c) for c in eligible),
        default=(3, None),
    )
    return best[::-1] if best[0] <= 2 else (None, None)


def test_fuzzy_match_has_full_recall_within_edit_distance_two(spark):
    rng, alphabet = random.Random(3), "abcÉé😀 "
    candidates = {"".join(rng.choices(alphabet, k=size % 30 + 1)) for size in range(90)}
    candidates |= {
        f"{rng.choice('aAb')} long road, flat {rng.randrange(300)}" for _ in range(40)
    }

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", "", *alphabet])
            num_deleted = rng.randrange(2)
            text = text[:pos] + inserted + text[pos + num_deleted :]
        return text

    probes = {add_typos(text) for text in sorted(candidates) * 6}
    input_dfs = (
        create_df(spark, [(0, text) for text in side], "block int, text string")
        for side in (probes, candidates)
    )
    matches_df = find_closest_match(*input_dfs, ["block"], "text")
    expected = [(text, *nearest(text, candidates)) for text in sorted(probes)]
    assert collect_sorted_tuples(matches_df.drop("block")) == [
        row for row in expected if row[1] is not None
    ]


def test_fuzzy_match_on_all_short_string_pairs_in_separate_blocks(spark):
    texts = [
        "".join(letters) for size in range(6) for letters in product("ab", repeat=size)
    ]
    pairs = list(enumerate(product([*texts, "cac", "acb", "cbca"], repeat=2)))
    input_dfs = (
        create_df(spark, [(n, pair[side]) for n, pair in pairs], BLOCKING_SCHEMA)
        for side in (0, 1)
    )
    expected = [
        (n, probe, *nearest(probe, [candidate])) for n, (probe, candidate) in pairs
    ]
    matches_df = find_closest_match(*input_dfs, ["n"], "text")
    assert collect_sorted_tuples(matches_df) == [
        row for row in expected if row[2] is not None
    ]


@pytest.mark.parametrize("length", [35, 175])
def test_fuzzy_match_bounds_intermediate_rows_for_shared_prefix(
    spark, monkeypatch, length
):
    rng = random.Random(4)
    street = ("12 " + "long winding road " * 10)[: length - 10]
    addresses = [
        f"{street} flat {number}" for number in rng.sample(range(1000, 10_000), 1000)
    ]
    typo_positions = [(rng.randrange(len(street)), address) for address in addresses]
    probes = {
        f"{address[:pos]}#{address[pos + 1 :]}": address
        for pos, address in typo_positions
    }
    row_counts = []

    def record_row_counts(func):
        def wrapper(*args, **kwargs):
            row_counts.append((df := func(*args, **kwargs)).count())
            return df

        return wrapper

    for name in ("_forms", "_meetings"):
        monkeypatch.setattr(fuzzy, name, record_row_counts(getattr(fuzzy, name)))
    input_dfs = (
        create_df(spark, [(0, text) for text in side], BLOCKING_SCHEMA)
        for side in (probes, addresses)
    )
    matches_df = find_closest_match(*input_dfs, ["n"], "text")
    assert collect_sorted_tuples(matches_df.drop("n")) == [
        (*pair, 1) for pair in sorted(probes.items())
    ]
    assert max(row_counts) < 500 * len(addresses)


def test_orphan_notes_relink_to_closest_address(spark, test_data, tmp_path):
    data_dir = write_edge_case_tables(test_data / "sf0.001", tmp_path)

    def count_by_key(table):
        rows = stored_rows(data_dir, table)
        keys = (
            (row["list_agent_direct_phone"], row["unparsed_address"]) for row in rows
        )
        return Counter(filter(all, keys))

    def blocking_key(phone, address):
        return phone, re.match("[0-9]*", address)[0] or object()

    listing_keys = count_by_key("sold_homes")
    expected = [
        (
            *key,
            count,
            *nearest(
                key[1],
                [
                    a
                    for p, a in listing_keys
                    if blocking_key(p, a) == blocking_key(*key)
                ],
            ),
        )
        for key, count in sorted(count_by_key("note_history").items())
        if key not in listing_keys
    ]
    assert any(row[3] for row in expected) and not all(row[3] for row in expected)
    assert collect_sorted_tuples(orphan_note_relink(spark, data_dir)) == expected
