"""Test the ML models on held-out data and on datasets with very little training data."""

import itertools
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import JOBS, read_rows, rows, sha256
from threatlake.functions.text import report_text
from threatlake.models import domain_verdicts, entities, mentions, severity, tagger
from threatlake.models.terms import TermClassifier
from threatlake.scratch import as_table
from threatlake.sources.tables import read_table
from threatlake.store import Store


def area_under_roc(scored_rows: list) -> float:
    positives, negatives = (
        [row.score for row in scored_rows if row.label == label]
        for label in (True, False)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2
        for pos, neg in itertools.product(positives, negatives)
    )
    return concordant_pairs / len(positives) / len(negatives)


def test_severity_classifier_beats_majority_baseline_and_saved_model_reproduces_predictions(
    spark, sample_dir, tmp_path
):
    predictions_df = JOBS["severity_classifier"](spark, sample_dir, str(tmp_path))
    test_rows = predictions_df.where("split = 'test'").collect()
    majority_label = Counter(
        row.label for row in predictions_df.where("split = 'train'").collect()
    ).most_common(1)[0][0]
    accuracy = sum(row.predicted == row.label for row in test_rows) / len(test_rows)
    baseline = sum(row.label == majority_label for row in test_rows) / len(test_rows)
    assert accuracy >= baseline + 0.1
    metrics_df = spark.read.parquet(f"{tmp_path}/quality.parquet")
    assert rows(metrics_df, "accuracy", "baseline_accuracy") == [
        pytest.approx((accuracy, baseline))
    ]

    cve_df = Store(spark, sample_dir).observations_of("nvd_cve").select("id", "summary")
    rescored_df = severity.predict(
        TermClassifier.load(spark, f"{tmp_path}/model"), severity.with_terms(cve_df)
    )
    assert rows(rescored_df, "id", "predicted") == rows(
        predictions_df, "observation_id", "predicted"
    )


def test_tagger_meets_auc_threshold_for_each_tag(spark, sample_dir, tmp_path):
    test_rows = (
        JOBS["learned_tagger"](spark, sample_dir, str(tmp_path))
        .where("split = 'test'")
        .collect()
    )
    reported_auc = dict(
        rows(spark.read.parquet(f"{tmp_path}/quality.parquet"), "tag", "area_under_roc")
    )
    for tag in tagger.LEARNED_TAGS:
        auc = area_under_roc([row for row in test_rows if row.tag == tag])
        assert auc >= 0.85 and reported_auc[tag] == pytest.approx(auc, abs=0.01)


def test_malicious_domains_score_higher(spark, data_root):
    scores = JOBS["domain_verdict_model"](spark, str(data_root / "sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and (row.label is None) == (row.split == "unlabelled")
        for row in scores
    )
    assert area_under_roc([row for row in scores if row.split == "test"]) >= 0.75


def test_domain_features_do_not_leak_own_or_test_labels(spark, lake):
    lake.certificate("trained.test", "a.test")
    lake.certificate("held-out.test", "b.test")
    labels = [("trained.test", "train", True), ("held-out.test", "test", True)]
    labels_df = spark.createDataFrame(
        labels, "domain string, split string, label boolean"
    )
    examples = domain_verdicts.examples(
        read_table(spark, lake.write(), "cert_entries"), labels_df
    ).collect()
    assert [
        row.domain for row in examples if any("malicious" in term for term in row.terms)
    ] == ["a.test"]


def test_themes_cluster_reports_with_shared_tags(spark, sample_dir):
    store = Store(spark, sample_dir)
    texts = dict(store.observations.select("id", F.lower(report_text())).collect())
    tags = defaultdict(set)
    for observation_id, tag in store.named_links().collect():
        tags[observation_id].add(tag)
    reports = rows(JOBS["report_themes"](spark, sample_dir))

    theme_sizes = Counter(report[1:] for report in reports)
    assert (
        5 <= len(theme_sizes) == len(dict(theme_sizes.keys())) <= 10
        and max(theme_sizes.values()) <= len(reports) / 2
    )
    for theme, terms in theme_sizes:
        text = " ".join(texts[report[0]] for report in reports if report[1] == theme)
        assert 1 <= len(terms.split(", ")) <= 5 and all(
            term in text for term in terms.split(", ")
        )
    pairs = Counter(
        (a[1] == b[1], bool(tags[a[0]] & tags[b[0]]))
        for a, b in itertools.combinations(reports, 2)
    )
    intra_rate, inter_rate = (
        pairs[same, True] / (pairs[same, True] + pairs[same, False])
        for same in (True, False)
    )
    assert intra_rate >= 2 * inter_rate


def test_recognizes_out_of_dictionary_entities_of_each_kind(spark, sample_dir):
    store = Store(spark, sample_dir)
    articles_df = read_table(spark, sample_dir, "report_bodies")
    sentences_df = as_table(mentions.split_sentences(store.observations, articles_df))
    names_df = as_table(
        entities.dictionary(store.tags, read_table(spark, sample_dir, "entity_names"))
    )
    capitalized_df = as_table(mentions.find_capitalized_names(sentences_df))
    held_out = dict(
        rows(
            names_df.where("listed IS NOT NULL").join(
                capitalized_df, "tag", "left_semi"
            )
        )[::2]
    )
    known_df = as_table(names_df.where(~F.col("tag").isin(*held_out)))
    entities_df = entities.recognize_entities(
        capitalized_df.unionByName(mentions.find_listed_names(sentences_df, known_df)),
        known_df,
    )
    predicted_kinds = dict(rows(entities_df.where("NOT known"), "tag", "kind"))
    people = {
        row.tag
        for row in capitalized_df.where("trail = 'wrote up the first'").collect()
    }
    places = {
        row.tag
        for row in capitalized_df.where("lead = 'victims are based in'").collect()
    }

    assert len(people) > 20 and len(places) > 20
    for kind in ("malware", "actor", "product"):
        expected = {tag for tag in held_out if held_out[tag] == kind}
        predicted = {
            tag
            for tag in held_out.keys() | people | places
            if predicted_kinds.get(tag) == kind
        }
        assert len(expected) > 20 and len(expected & predicted) >= 0.95 * len(
            predicted
        ), (kind, predicted - expected)
        assert len(expected & predicted) >= (0.95 if kind == "malware" else 0.9) * len(
            expected
        ), (kind, expected - predicted)


def test_tags_match_case_insensitively_and_require_evidence_of_entity_kind(lake):
    for name in ("lazarus", "fancy bear", "emotet", "njrat", "bear"):
        lake.tag(name)
    lake.observation(
        "news",
        title="New Emotet Wave Hits Banks",
        summary="It is attributed to Lazarus.",
    )
    lake.observation(
        "news", summary="A campaign linked to Fancy Bear dropped emotet and njRAT"
    )
    lake.add(
        "report_bodies",
        observation_id=lake.observation("news"),
        body='<b>FANCY\nBEAR</b>\'s "Emotet-based" kit',
    )
    assert rows(
        lake.run("threat_entity_extraction"), "observation_id", "name", "kind"
    ) == [
        (1, "emotet", "malware"),
        (1, "lazarus", "actor"),
        (2, "emotet", "malware"),
        (2, "fancy bear", "actor"),
        (3, "emotet", "malware"),
        (3, "fancy bear", "actor"),
    ]


def test_rare_terms_remain_predictive_in_large_vocabulary(lake):
    lake.source("news", "rss")
    common_text = " ".join(f"w{i}" for i in range(70_000))
    cases = [(common_text, ["low"])] * 6 + [
        ("zyxlock zyxcrypt", ["critical"]),
        ("zyxtypo zyxfont", ["low"]),
    ] * 4
    for i, (summary, tags) in enumerate(cases):
        for source in ("news", "nvd_cve"):
            lake.observation(
                source, tags, title="", summary=summary, content_hash=f"f{source}{i}"
            )
    assert all(
        label == predicted
        for label, predicted in rows(
            lake.run("severity_classifier"), "label", "predicted"
        )
    )
    assert {("zyxcrypt, zyxlock",), ("zyxfont, zyxtypo",)} < set(
        rows(lake.run("report_themes"), "theme_terms")
    )


def test_extracts_entities_of_each_kind(lake):
    # All entity names in these reports are fictional.
    reports = [
        "The files were dropped by Zorblat. They hit Acmo GateKeeper 4.2.1 on Monday.",
        "A stealer was dropped by Quillfang, says the Velvet Heron group.",
        "It was dropped by Nimbusrat. Traffic from Paris 192.0.2.1 went to Mail.Example.Test.",
        "Acmo GateKeeper: APT99 spreads the Frostmoth ransomware through Bexley Mail (CVE-2026-0001).",
    ]
    lake.tag("Quillfang")
    for i, summary in enumerate(reports):
        lake.observation(
            "news", ["zorblat"][i:], title="New Wave Hits Help Desks", summary=summary
        )
    assert rows(lake.run("threat_entity_extraction").drop("known")) == [
        (1, "acmo gatekeeper", "product", True),
        (1, "zorblat", "malware", False),
        (2, "quillfang", "malware", True),
        (2, "velvet heron group", "actor", True),
        (3, "nimbusrat", "malware", True),
        (4, "acmo gatekeeper", "product", True),
        (4, "apt99", "actor", True),
        (4, "bexley mail", "product", True),
        (4, "frostmoth", "malware", True),
    ]


def test_listed_names_match_only_at_alphanumeric_boundaries(lake):
    # All entity names are fictional.
    for i, name in enumerate(["Red  Owl\xa0", "owl", "OWL", "Zed++", ".zed", " "]):
        lake.add(
            "entity_names",
            entity_id=i,
            kind=("actor", "malware", "product")[i % 3],
            name=name,
        )
    lake.observation("news", ["Owl "], title="RED\nOWL's zed++", summary="a .zed")
    lake.observation(
        "news", title="owls, owl2, éowl, zed++x and a.zed are red", summary="owl_"
    )
    assert rows(lake.run("threat_entity_extraction", withhold=False)) == [
        (1, ".zed", "malware", True, True),
        (1, "owl", "malware", True, False),
        (1, "red owl", "actor", True, True),
        (1, "zed++", "actor", True, True),
        (2, "owl", "malware", True, True),
    ]


def test_occurrences_match_regex_reference_for_all_short_strings(spark):
    def contains_name(text: str, name: str) -> bool:
        return bool(
            re.search(
                rf"(?<!\w){re.escape(name)}(?!\w)", " ".join(text.lower().split())
            )
        )

    texts = list(enumerate(map("".join, itertools.product("aÉ+ \xa0", repeat=5))))
    names = {" ".join(text[:3].lower().split()) for _, text in texts} - {""}
    matches_df = mentions.occurrences(
        spark.createDataFrame([*texts, (-1, None)], "observation_id long, text string"),
        spark.createDataFrame([(name,) for name in names], "name string"),
    )
    expected = sorted(
        (text_id, name)
        for text_id, text in texts
        for name in names
        if contains_name(text, name)
    )
    assert sorted(rows(matches_df, "observation_id", "name")) == expected


def test_extracts_all_known_names_and_most_withheld_names(spark, sample_dir, tmp_path):
    def normalize(text: str | None) -> str:
        return " ".join((text or "").lower().split())

    entity_rows = sorted(
        read_rows(sample_dir, "entity_names"), key=lambda row: -row["entity_id"]
    )
    kind_by_name = {normalize(row["name"]): row["kind"] for row in entity_rows}
    articles = {
        row["observation_id"]: row["body"]
        for row in read_rows(sample_dir, "report_bodies")
    }
    max_len = max(map(len, kind_by_name))
    known = set()
    withheld = set()
    for row in read_rows(sample_dir, "observations"):
        for text in map(
            normalize, (row["title"], row["summary"], articles.get(row["id"]))
        ):
            boundaries = [
                -1,
                *(pos for pos, char in enumerate(text) if not char.isalnum()),
                len(text),
            ]
            for i, boundary in enumerate(boundaries):
                ends = itertools.takewhile(
                    lambda end: end <= boundary + 1 + max_len,
                    boundaries[i + 1 : i + max_len],
                )
                for name in kind_by_name.keys() & {
                    text[boundary + 1 : end] for end in ends
                }:
                    (withheld if sha256(name) < "4" else known).add(
                        (row["id"], name, kind_by_name[name])
                    )

    extracted = JOBS["threat_entity_extraction"](
        spark, sample_dir, str(tmp_path)
    ).collect()
    assert sorted(row[:3] for row in extracted if row.known) == sorted(known)
    metrics = {
        row.kind: row
        for row in spark.read.parquet(f"{tmp_path}/quality.parquet").collect()
    }
    for kind in ("malware", "actor", "product"):
        expected = {mention for mention in withheld if mention[2] == kind}
        predicted = {row[:3] for row in extracted if row.kind == kind and not row.known}
        recall, precision = (
            len(expected & predicted) / len(mention_set)
            for mention_set in (expected, predicted)
        )
        assert recall >= 0.7 and precision >= 0.5, metrics
        assert (metrics[kind].recall, metrics[kind].precision) == (recall, precision)


@pytest.mark.parametrize(
    ("job", "source", "answer"),
    [
        ("severity_classifier", "nvd_cve", "predicted"),
        ("learned_tagger", "news", "score"),
    ],
)
def test_identical_text_gets_same_prediction_in_train_and_test_splits(
    lake, job, source, answer
):
    lake.source("news", "rss")
    cases = [
        ("locks files", ["ransomware", "low", "critical"]),
        ("cosmetic glitch", ["low"]),
        (None, ["medium"]),
    ]
    for i, (summary, tags) in enumerate(cases * 8):
        lake.observation(source, tags, title="", summary=summary, content_hash=f"f{i}")
    for i, (summary, _) in enumerate(cases * 20):
        lake.observation(
            source, ["high"], title="", summary=summary, content_hash=f"0{i}"
        )
    result_df = lake.run(job)
    if job == "learned_tagger":
        result_df = result_df.where("tag = 'ransomware'")
    predictions = [row[1] for row in rows(result_df, "observation_id", answer)]
    assert predictions == predictions[:3] * 28
    assert predictions[:3] in (
        ["critical", "low", "medium"],
        pytest.approx([1, 0, 0], abs=0.2),
    )


@pytest.mark.parametrize("content_hash", ["0 is held out", "f is for training"])
def test_models_handle_single_example_with_no_terms(lake, content_hash):
    lake.source("news", "rss")
    lake.observation("news", ["malware"], title="", content_hash=content_hash)
    lake.observation("nvd_cve", ["low"], content_hash=content_hash)
    lake.observation("virustotal", external_id="a.test", content_hash=content_hash)
    lake.certificate("a.test")
    assert rows(lake.run("severity_classifier"), "predicted") == [
        ("low" if content_hash[0] == "f" else None,)
    ]
    assert [
        0 <= score <= 1 for (score,) in rows(lake.run("learned_tagger"), "score")
    ] == [True] * 5
    assert [
        0 <= score <= 1 for (score,) in rows(lake.run("domain_verdict_model"), "score")
    ] == [True]
    assert rows(lake.run("report_themes")) == [(1, 0, "")]


def test_clustering_handles_fewer_texts_than_themes(lake):
    lake.source("news", "rss")
    for title in ("Botnet grows", "BOTNET GROWS", "", "Mail lure"):
        lake.observation("news", title=title)
    themes = rows(lake.run("report_themes"))
    assert (
        themes[0][1:] == themes[1][1:] != themes[3][1:]
        and themes[0][2] == "botnet, grows"
    )
