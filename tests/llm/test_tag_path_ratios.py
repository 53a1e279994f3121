"""Compare tag-path ratios and smoothing with a reference implementation on random pages."""

import random
from xml.etree.ElementTree import Element, SubElement, tostring

import numpy as np
import pytest

from coverlens.llm import tag_paths
from coverlens.llm.page_blocks import extract_text_blocks


def generate_random_page(seed):
    rng = random.Random(seed)
    containers = [Element("body")]
    for _ in range(rng.randint(1, 12)):
        containers.append(
            SubElement(
                rng.choice(containers), rng.choice(["div", "section", "blockquote"])
            )
        )
    for _ in range(rng.randint(1, 30)):
        leaf = SubElement(rng.choice(containers), rng.choice(["p", "h2"]))
        leaf.text = " ".join(
            rng.choices(["mill", "lane,", "wet.", "R&D"], k=rng.randint(1, 40))
        )
        if rng.random() < 0.3:
            SubElement(leaf, "a", href="/elsewhere").text = "more" * rng.randint(1, 9)
    return containers[0]


def collect_leaves(element, path=()):
    path += (element.tag,)
    if element.text:
        return [(path, "".join(element.itertext()), len(element.findtext("a", "")))]
    return [leaf for child in element for leaf in collect_leaves(child, path)]


def reference_score(blocks, path):
    path_blocks = [
        (text, link_chars)
        for block_path, text, link_chars in blocks
        if block_path == path
    ]
    length = sum(len(text) for text, _ in path_blocks)
    punct_count = 1 + sum(text.count(",") + text.count(".") for text, _ in path_blocks)
    non_link_ratio = 1 - sum(link_chars for _, link_chars in path_blocks) / length
    return (
        length
        * (length / len(path_blocks))
        * punct_count
        * (punct_count / len(path_blocks))
    ) ** 0.25 * non_link_ratio**2


def reference_smoothed_score(paths, scores, index):
    def weight(other_index):
        path = paths[index]
        other_path = paths[other_index]
        prefix_length = max(
            n
            for n in range(min(len(path), len(other_path)) + 1)
            if path[:n] == other_path[:n]
        )
        kernel_weight = {0: 1, 1: 0.61, 2: 0.14}.get(abs(index - other_index), 0)
        return kernel_weight / (1 + len(path) + len(other_path) - 2 * prefix_length)

    return np.average(
        scores, weights=[weight(other_index) for other_index in range(len(paths))]
    )


@pytest.mark.parametrize("seed", range(20))
def test_blocks_ratios_and_smoothed_scores_match_reference_implementation(seed):
    page = generate_random_page(seed)
    expected = collect_leaves(page)
    blocks = extract_text_blocks(tostring(page, "unicode", "html"))
    assert [(block.text, block.linked) for block in blocks] == [
        leaf[1:] for leaf in expected
    ]

    paths = [path for path, _, _ in expected]
    expected_scores = [reference_score(expected, path) for path in paths]
    path_ids = np.unique_inverse(
        [block.element.path for block in blocks]
    ).inverse_indices
    actual_scores = tag_paths._score_paths(blocks, path_ids)[path_ids]
    assert actual_scores == pytest.approx(expected_scores)
    expected_smoothed = [
        reference_smoothed_score(paths, expected_scores, i) for i in range(len(paths))
    ]
    assert tag_paths._smooth_scores(actual_scores, blocks) == pytest.approx(
        expected_smoothed
    )
