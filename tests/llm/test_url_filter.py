import re
from random import Random

import numpy as np
import pytest
from tillhouse.llm import queries
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    filter_urls,
    propagate_trust,
    create_rules_df,
)


def reference_rule_match(url, rules=queries.URL_RULES):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda letter: letter[0].lower(), match[1]), match[2])
        if match
        else ("", "")
    )
    matching_rules = [
        (domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if (host == domain or host.endswith("." + domain))
        and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, ALLOW)),
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_exceeds_distrust(shuffling):
    # Fictional hosts. The blocklisted host was never crawled, so it appears only as a link target.
    links = {
        "portal.edu": ["news.org"],
        "news.org": ["spam.biz"],
        "farm.org": ["spam.biz"],
        "feeder.org": ["farm.org"],
        "bystander.org": [],
    }
    rows = [
        (
            f"http://{host}/",
            "".join(f'<a href="//{target}/x">' for target in targets),
            1,
        )
        for host, targets in links.items()
    ]
    pages_df = shuffling.createDataFrame(rows, "url string, html string, Verdict int")
    rules = [
        (ALLOW, "edu", "/"),
        (BLOCK, "SPAM.biz", ""),
        (ALLOW, "spam.biz", ""),
        (None, "org", ""),
    ]
    result_df = filter_urls(pages_df, create_rules_df(shuffling, rules))
    assert result_df.columns == [
        "url",
        "html",
        "host",
        "path",
        "rule",
        "verdict",
        "trust",
        "distrust",
    ]
    assert {row.host for row in result_df.collect() if row.verdict == BLOCK} == {
        "farm.org",
        "feeder.org",
    }


def test_trust_scores_match_matrix_reference(spark):
    rng, num_hosts, num_steps = Random(0), 12, 4
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(25)}
    edges_df = spark.createDataFrame(
        [tuple(map(str, edge)) for edge in edges], "source string, target string"
    )
    seeds_df = spark.createDataFrame(
        [("0", ALLOW), ("1", ALLOW), ("2", BLOCK)], "host string, verdict string"
    )
    scores = {
        int(row.host): row
        for row in propagate_trust(edges_df, seeds_df, 0.85, num_steps).collect()
    }
    adjacency = np.array(
        [
            [(source, target) in edges for target in range(num_hosts)]
            for source in range(num_hosts)
        ],
        float,
    )
    for column, matrix, seed_hosts in [
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ]:
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = sum(
            np.linalg.matrix_power(transition, step)[seed_hosts].sum(axis=0)
            for step in range(num_steps + 1)
        )
        actual = [
            scores[host][column] if host in scores else 0 for host in range(num_hosts)
        ]
        assert actual == pytest.approx(expected, abs=1e-8)
