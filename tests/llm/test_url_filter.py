from collections import Counter
from random import Random

from pyspark.sql.types import BooleanType

from driftboard.llm import plans, url_filter
from driftboard.llm.boosting import BoostingSettings, train_boosted_trees
from driftboard.llm.url_filter import ALLOW, BLOCK, UrlRule
from driftboard.sources.schemas import DOUBLE, STRING, build_struct
from tests.comparison import collect_records, collect_rows
from tests.llm import corpus
from tests.llm.corpus import PAGE_SCHEMA, generate_text, table

LABELLED_URL_SCHEMA = build_struct(url=STRING, label=BooleanType())
SMALL_BOOSTING_SETTINGS = BoostingSettings(n_trees=4, depth=2)
LONG_PATH = "/de/" + "é0" * 100_000

# Synthetic URLs, each with its expected host, path, matching rule and verdict.
CASES = [
    (
        "https://Blog.EXAMPLE.org/es/1?a=/b",
        "blog.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    ("https://example.org/en/19#x", "example.org", "/en/19", "example.org/en/1", BLOCK),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("https://anexample.org/es/", "anexample.org", "/es/", "org/", ALLOW),
    ("x://org/a\nb://c.com/de/", "org", "/a\nb://c.com/de/", "org/", ALLOW),
    ("https://example.org?/es/", "example.org", "", None, ALLOW),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
    ("http://Ä.com/fr/", "Ä.com", "/fr/", "com/fr/", ALLOW),
    (f"://a.com{LONG_PATH}", "a.com", LONG_PATH, "com/de/", BLOCK),
    ("http://telecom/de/", "telecom", "/de/", None, ALLOW),
    ("http://b.net/aa", "b.net", "/aa", "b.net/", BLOCK),
    ("example.org/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    *[(None, "", "", None, ALLOW)] * 2,
]


def generate_labelled_url(random):
    """Return a random (url, should_block) pair, labelled by its TLD, digits or query parameters."""
    domain = generate_text(random.getrandbits(30), 1)
    category = random.randrange(6)
    tld = "zip" if category == 0 else random.choice(["com", "org", "net"])
    page = (
        str(random.getrandbits(70))
        if category == 1
        else generate_text(random.getrandbits(30), 4)
    )
    query = "?a=b&c=d&e=f&g=h" if category == 2 else random.choice(["", "?page=two"])
    return f"https://{domain}.{tld}/{page.replace(' ', '-')}{query}", category < 3


def test_longest_matching_rule_takes_precedence_and_untrained_model_allows(spark):
    rules = [
        UrlRule(ALLOW, "net", "/aa"),
        UrlRule(BLOCK, "b.net", "/"),
        *plans.URL_RULES,
    ]
    pages_df = corpus.with_conflicting_columns(
        table(spark, [(None, case[0]) for case in CASES], PAGE_SCHEMA)
    )
    model = url_filter.train_url_model(
        table(spark, [(None, True), ("x", None)], LABELLED_URL_SCHEMA)
    )
    classified_df = url_filter.classify_urls(pages_df, rules, model)
    actual = collect_rows(
        classified_df.select("url", "host", "path", "rule", "verdict")
    )
    assert Counter(actual) == Counter(CASES)
    assert corpus.get_preserved_columns(classified_df) == set(
        corpus.CONFLICTING_COLUMNS
    ) - {"host", "path", "rule", "verdict"}


def test_lexical_features_match_hand_computed_values(spark):
    schema = build_struct(url=STRING, host=STRING, path=STRING)
    urls_df = table(spark, [("a://a.a/1/1?1&a1", "a.a", "/1/1"), ("", "", "")], schema)
    features = collect_rows(urls_df.select(*url_filter.lexical_features().values()))
    assert features == [(0,) * 8, (16, 3, 4, 2, 2, 0.25, 2.5, 2)]


def test_boosted_trees_learn_two_feature_interaction(spark):
    rows = [(x, y, x > 5 and y <= 3) for x in range(10) for y in range(10)] * 3
    train_df = table(spark, rows, build_struct(x=DOUBLE, y=DOUBLE, label=BooleanType()))
    model = train_boosted_trees(train_df, ["x", "y"], SMALL_BOOSTING_SETTINGS)
    predictions = collect_rows(train_df.select("label", model.probability()))
    assert all(label == (probability > 0.5) for label, probability in predictions)


def test_model_is_accurate_on_held_out_urls(spark):
    random = Random(0)
    urls = [generate_labelled_url(random) for _ in range(1200)]
    model = url_filter.train_url_model(
        table(spark, urls[:900], LABELLED_URL_SCHEMA), max_examples=600
    )
    classified_df = url_filter.classify_urls(
        table(spark, urls[900:], LABELLED_URL_SCHEMA), [], model
    )
    predictions = collect_rows(classified_df.select("label", "verdict"))
    assert (
        sum(label == (verdict == BLOCK) for label, verdict in predictions) >= 0.97 * 300
    )


def test_report_verdicts_and_model_scores_agree_with_rules(spark, sample_dir):
    report = collect_records(plans.url_verdicts(spark, sample_dir))
    assert [(row.page_id,) for row in report] == corpus.read_table_rows(
        sample_dir, "pages", "page_id"
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in plans.URL_RULES}
    matched_rows = [row for row in report if row.rule]
    assert all(row.verdict == verdict_by_rule[row.rule] for row in matched_rows)

    def mean_probability(verdict):
        probabilities = [
            row.block_probability for row in matched_rows if row.verdict == verdict
        ]
        return sum(probabilities) / len(probabilities)

    assert mean_probability(BLOCK) > mean_probability(ALLOW)
