from collections import Counter, defaultdict

import pytest

from hopweave.jobs import ranking
from tests.support import brute
from tests.support.checks import (
    assert_close,
    assert_rows,
    read_notes,
    read_versioned_table,
)
from tests.support.dataset import greatest_by_id


@pytest.mark.also_on("sf0.001", "barren", "empty")
def test_pagerank(spark, data):
    ranks = brute.pagerank(data.titles, data.links)
    expected = [
        (article, title, ranks[article]) for article, title in data.titles.items()
    ]
    assert_close(ranking.pagerank(spark, data.folder), expected)


@pytest.mark.also_on("barren", "empty")
def test_top_ranked(spark, data):
    names = greatest_by_id(row[:2] for row in data.rows("people"))
    edges = [
        (src, dst)
        for src, dst, _, _ in data.rows("social_edges")
        if src in names and dst in names
    ]
    top_people = brute.top_k(brute.pagerank(names, edges))
    expected = [
        (position, person, names[person], data.ages[person], rank)
        for position, person, rank in top_people
    ]
    assert_close(ranking.top_ranked(spark, data.folder), expected)


@pytest.mark.also_on("sf0.001", "barren", "empty")
def test_stable_ranking(spark, data, tmp_path, capsys):
    rankings = brute.top_lists_until_repeat(data.titles, data.links)
    iterations = len(rankings) - 1
    expected = [
        (position, article, data.titles[article], rank, iterations)
        for position, article, rank in rankings[-2]
    ]
    assert_close(
        ranking.stable_ranking(spark, data.folder, output_dir=str(tmp_path)), expected
    )

    skipped_counts = {
        table: len(data.rows(table)) - len(data.fields(table))
        for table in ("article_lines", "link_lines")
    }
    assert read_notes(tmp_path) == [
        f"Article lines skipped for lack of a tab: {skipped_counts['article_lines']}",
        f"Link lines skipped for lack of a tab: {skipped_counts['link_lines']}",
        (
            f"Iterations needed for a stable top 10: {iterations}"
            if expected
            else "There are no articles to rank"
        ),
    ]
    preview = capsys.readouterr().out
    assert "relationship" in preview and "title" in preview


@pytest.mark.also_on("barren", "empty")
def test_stable_iterations(spark, data):
    rankings = brute.top_lists_until_repeat(data.titles, data.links)
    expected = [
        (n, *row[:2], n == len(rankings) - 1)
        for n, top_rows in enumerate(rankings, 1)
        for row in top_rows
    ]
    assert_rows(ranking.stable_iterations(spark, data.folder), expected)


def test_reset_probability_sweep(spark, data):
    expected = []
    for percent in (5, 15, 30, 50):
        rankings = brute.top_lists_until_repeat(data.titles, data.links, percent / 100)
        expected += [(percent, *row, len(rankings) - 1) for row in rankings[-2]]
    assert_close(ranking.reset_probability_sweep(spark, data.folder), expected)


def test_pagerank_converged(spark, data):
    converged_ranks = brute.pagerank(data.titles, data.links, iterations=150)
    assert_close(
        ranking.pagerank_converged(spark, data.folder),
        converged_ranks.items(),
        rel=0.001,
    )


def test_resume_pagerank(spark, data, tmp_path):
    checkpoint_ranks, final_ranks = (
        brute.pagerank(data.titles, data.links, iterations) for iterations in (8, 20)
    )
    resumed_df = ranking.resume_pagerank(spark, data.folder, output_dir=str(tmp_path))
    assert_close(
        resumed_df,
        [
            (article, checkpoint_ranks[article], final_ranks[article])
            for article in data.titles
        ],
    )
    assert_close(read_versioned_table(spark, tmp_path / "ranks"), final_ranks.items())
    assert read_notes(tmp_path) == [
        "Iterations run to get to iteration 8: 8",
        "Iterations run to get to iteration 20: 12",
    ]


def test_weighted_pagerank(spark, data):
    ranks = brute.pagerank(data.values, [edge for edge in data.roads if edge[2] > 0])
    assert_close(ranking.weighted_pagerank(spark, data.folder), ranks.items())


def test_topic_pagerank(spark, data):
    seeds = defaultdict(set)
    for article, topic, _ in data.rows("article_topics"):
        if article in data.titles:
            seeds[topic].add(article)
    ranks = {
        topic: brute.pagerank(data.titles, data.links, anchors=seeds[topic])
        for topic in seeds
    }
    expected = [
        (topic, *row) for topic in seeds for row in brute.top_k(ranks[topic], 20)
    ]
    assert_close(ranking.topic_pagerank(spark, data.folder), expected)


def test_monthly_follow_ranking(spark, data):
    follows = [
        (src, dst, ts.date().replace(day=1))
        for src, dst, kind, ts in data.social
        if kind == "follow" and ts
    ]
    expected = []
    for month in {month for _, _, month in follows}:
        edges = {
            (src, dst) for src, dst, start_month in follows if start_month <= month
        }
        expected += [
            (month, *row)
            for row in brute.top_k(brute.pagerank(brute.ends(edges), edges))
        ]
    assert_close(ranking.monthly_follow_ranking(spark, data.folder), expected)


def test_rank_contributors(spark, data):
    ranks = brute.pagerank(data.titles, data.links)
    out_degrees = Counter(src for src, _ in data.links)
    expected = []
    for _, top_article, _ in brute.top_k(ranks):
        inlink_counts = Counter(src for src, dst in data.links if dst == top_article)
        contributions = {
            src: 0.85 * ranks[src] * count / out_degrees[src]
            for src, count in inlink_counts.items()
        }
        expected += [(top_article, *row) for row in brute.top_k(contributions, 5)]
    assert_close(ranking.rank_contributors(spark, data.folder), expected)


def test_hubs_and_authorities(spark, data):
    def sum_incoming_scores(scores, edges):
        totals = dict.fromkeys(data.titles, 0)
        for src, dst in edges:
            totals[dst] += scores[src]
        return totals

    hubs = dict.fromkeys(data.titles, 1)
    for _ in range(10):
        authorities = sum_incoming_scores(hubs, data.links)
        hubs = sum_incoming_scores(authorities, brute.reverse_edges(data.links))
    hubs, authorities = brute.rescaled(hubs), brute.rescaled(authorities)
    expected = [
        (article, hubs[article], authorities[article]) for article in data.titles
    ]
    assert_close(ranking.hubs_and_authorities(spark, data.folder), expected)


def test_hops_from_top_article(spark, data):
    expected = []
    for _, top_id, _ in brute.top_k(brute.pagerank(data.titles, data.links), 1):
        hops_from, hops_to = brute.costs(data.links, top_id), brute.costs(
            brute.reverse_edges(data.links), top_id
        )
        expected = [
            (article, hops_from.get(article), hops_to.get(article))
            for article in data.titles
        ]
    assert_rows(ranking.hops_from_top_article(spark, data.folder), expected)


@pytest.mark.also_on("sf0.001", "empty")
def test_rank_stored_graph(spark, data, tmp_path):
    iterations = len(brute.top_lists_until_repeat(data.titles, data.links)) - 1
    ranks = brute.pagerank(data.titles, data.links, iterations)
    out_degrees = Counter(src for src, _ in data.links)
    weights = [
        (src, dst, count / out_degrees[src])
        for (src, dst), count in Counter(data.links).items()
    ]
    expected = [
        (src, dst, weight, ranks[src], ranks[dst], iterations)
        for src, dst, weight in weights
    ]
    assert_close(
        ranking.rank_stored_graph(spark, data.folder, output_dir=str(tmp_path)),
        expected,
    )
    articles = [
        (article, title, ranks[article]) for article, title in data.titles.items()
    ]
    assert_close(read_versioned_table(spark, tmp_path / "ranked_vertices"), articles)
    assert_close(read_versioned_table(spark, tmp_path / "weighted_links"), weights)
