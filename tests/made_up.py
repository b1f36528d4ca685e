"""Generators for small input tables with edge cases. All tickers, prices and text are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import day, append_input_rows

NAN, INF = math.nan, math.inf

LEXICON = {
    "good": 2.0,
    "great": 3.1,
    "bad": -2.5,
    "meh": -0.1,
    "naïve": -1.1,
    ":)": 1.4,
    "ok": 0.9,
}
MODIFIERS = {
    "very": "booster",
    "barely": "dampener",
    "not": "negator",
    "isn't": "negator",
}
FILLERS = ("but", "the", "results", "4.5%", "東区", "--", "a")
SEPARATORS = (
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
)
BAD_TIMES = (
    None,
    "",
    "n/a",
    "2021-02-30",
    "2020-01-05T25:00:00",
    " 2020-01-05",
    "2020-01-05\n",
)
BAD_BODIES = (
    None,
    "",
    "<html>gone</html>",
    '{"error":"later"}',
    '{"results":[{"id":"a',
    "[1]",
)
# Suffixes that make a body invalid JSON on its own, but not when embedded in a larger document.
TRAILING_JUNK = (',"x":1', "}]", "}]junk", '},{"a":1', "]", ',{"a":1}', ',{"_seal":1}]')


def text(rng: random.Random) -> str:
    """Generate mixed-case lexicon, modifier and filler words with punctuation and irregular whitespace."""
    words = rng.choices([*LEXICON, *MODIFIERS, *FILLERS], k=rng.randint(0, 9))
    cased = [rng.choice((word, word, word.upper(), word.title())) for word in words]
    punctuated = [
        rng.choice(("{}", "{}", "{}", "{},", "({})", "{}!!", "{}?")).format(w)
        for w in cased
    ]
    return "".join(word + rng.choice(SEPARATORS) for word in punctuated)


def generate_timestamp_string(rng: random.Random, days: range) -> str | None:
    """Generate a timestamp in one of the feed formats, or occasionally an invalid value."""
    if rng.random() < 0.08:
        return rng.choice(BAD_TIMES)
    time_suffix = rng.choice(
        ("", "T09:30:00Z", " 23:30:00-05:00", "T01:15:00.250+05:30", " 12:00:00")
    )
    return f"{day(rng.choice(days))}{time_suffix}"


def _generate_fetch_time(rng: random.Random) -> datetime:
    return datetime(2020, 6, 1, tzinfo=UTC) + timedelta(
        days=rng.choice((0, 0, 400, 2000))
    )


def _maybe_corrupt(rng: random.Random, value, *replacements, rate: float = 0.03):
    return rng.choice(replacements) if rng.random() < rate else value


def bars(rng: random.Random) -> list[tuple]:
    """Generate price bars starting before the study period, with duplicates, a halt and invalid values."""
    rows = []
    for ticker, sessions in {"SPY": 150, "AAA": 120, "aaa": 40, "NEW": 10}.items():
        close = 100.0
        for session in range(-3, sessions):
            halted = ticker == "AAA" and 60 <= session < 90
            close *= 1 if halted else math.exp(rng.gauss(0, 0.02))
            for _ in range(rng.choice((1,) * 9 + (3,))):
                half_range = 0 if halted else rng.uniform(0.001, 0.03)
                prices = [
                    close,
                    close * (1 + half_range),
                    close * (1 - half_range),
                    close,
                ]
                prices = [
                    _maybe_corrupt(rng, p, None, NAN, INF, 0.0, rate=0.002)
                    for p in prices
                ]
                volume = _maybe_corrupt(rng, rng.randint(1, 9) * 1000, None, 0)
                rows.append(
                    (
                        ticker,
                        day(session + session // 5 * 2),
                        *prices,
                        volume,
                        _generate_fetch_time(rng),
                    )
                )
    rng.shuffle(rows)
    return [(bar_id, *row) for bar_id, row in enumerate(rows)]


def news_pages(rng: random.Random) -> list[tuple]:
    """Generate news pages with duplicate articles, retries, malformed bodies and non-object array elements."""

    def generate_article() -> dict:
        fields = {
            "id": _maybe_corrupt(rng, f"n{rng.randint(0, 5)}", None, "", rate=0.2),
            "published_utc": generate_timestamp_string(
                rng, rng.choice((range(-5, 230),) * 9 + (range(2190, 2195),))
            ),
            "title": _maybe_corrupt(rng, text(rng), None),
            "description": text(rng),
        }
        return {name: value for name, value in fields.items() if rng.random() > 0.03}

    page_results = [
        [_maybe_corrupt(rng, generate_article(), None, 7) for _ in range(n % 25)]
        for n in range(60)
    ]
    bodies = [
        json.dumps({"status": "OK", "results": results}) for results in page_results
    ]
    bodies += [*bodies[:8], *BAD_BODIES, bodies[9] + " junk", bodies[9][:-1]]
    tickers = rng.choices(("SPY", "SPY", "AAA", "NEW", "UNLISTED"), k=len(bodies))
    pages = [
        (n, tickers[n], _generate_fetch_time(rng), body)
        for n, body in enumerate(bodies)
    ]
    malformed = [None, *[bodies[9] + suffix for suffix in TRAILING_JUNK]]
    fetched_at = _generate_fetch_time(rng)
    return [
        *pages,
        *[
            (n, "BROKEN", fetched_at, body)
            for n, body in enumerate(malformed, len(pages))
        ],
    ]


def posts(rng: random.Random, count: int = 190) -> list[tuple]:
    """Generate posts with invalid labels, missing tickers and text, and duplicates."""
    labels = (
        None,
        None,
        None,
        "positive",
        "NEGATIVE",
        "Neutral",
        "pOsitive",
        " negative",
        "2",
    )
    rows = [
        (
            post_id,
            rng.choice(("SPY", "SPY", "AAA", None)),
            generate_timestamp_string(rng, range(-2, 60)),
            _maybe_corrupt(rng, text(rng), None, " "),
            rng.choice(labels),
        )
        for post_id in range(count)
    ]
    return [(*row, _generate_fetch_time(rng)) for row in rows + rows[: count // 10]]


def generate_fear_greed_payloads(rng: random.Random) -> list[tuple]:
    """Generate overlapping payloads with malformed entries, plus entirely invalid payloads."""

    def generate_entry(day_offset: int) -> dict:
        epoch_seconds = str(
            1_577_836_800 + 86_400 * day_offset + rng.randint(0, 86_399)
        )
        return {
            "timestamp": _maybe_corrupt(
                rng, epoch_seconds, None, "", "1e9", "9" * 25, rate=0.1
            ),
            "value": _maybe_corrupt(
                rng, str(rng.randint(0, 100)), "41.5", " +45 ", "n/a", rate=0.2
            ),
            "value_classification": _maybe_corrupt(
                rng, rng.choice(("Fear", " Extreme Greed")), None
            ),
        }

    day_ranges = (range(120, -5, -1), range(220, 90, -1))
    bodies = [
        json.dumps({"data": [generate_entry(day_offset) for day_offset in days]})
        for days in day_ranges
    ]
    payloads = [
        (n, _generate_fetch_time(rng), body)
        for n, body in enumerate([*BAD_BODIES, *bodies])
    ]
    malformed = [
        (-n, payloads[0][1], bodies[1] + suffix)
        for n, suffix in enumerate(TRAILING_JUNK, 1)
    ]
    return [*malformed, *payloads]


def generate_panel_rows(
    rng: random.Random,
    sessions: dict[str, int],
    tone_effect: float = 0.0,
    error_rate: float = 0.03,
) -> list[dict]:
    """Generate raw panel rows in which sentiment lowers next-session volatility, scaled by ``tone_effect``.

    The effect is three times as strong when the VIX is high.
    """
    market = [
        {
            "vix": round(rng.uniform(10, 40), 1),
            "treasury_yield": round(rng.uniform(1, 5), 2),
            "covid_trend": float(rng.randint(0, 100)),
            "fear_greed_numeric": rng.choice((-1.0, -0.0, 0.0, 0.5)),
            "polygon_sentiment_mean": round(rng.uniform(-0.5, 0.5), 2),
            "polygon_positive_pct": round(rng.random(), 1),
            "polygon_negative_pct": round(rng.random(), 1),
            "news_sentiment_mean": 0.25,
        }
        for _ in range(max(sessions.values()))
    ]
    rows = []
    for ticker, count in sessions.items():
        for session in range(count):
            previous = market[session - 1]
            effect = (
                tone_effect
                * previous["polygon_sentiment_mean"]
                * (3 if previous["vix"] > 25 else 1)
            )
            for _ in range(_maybe_corrupt(rng, 1, 2, 4, rate=3 * error_rate)):
                features = {
                    "returns": round(rng.gauss(0, 0.02), 4),
                    "volatility_21d": round(rng.lognormvariate(-1, 0.6), 3),
                    "parkinson_vol": round(rng.gauss(0.4, 0.03) - effect, 3),
                    "volume_change": rng.gauss(0, 1),
                    "intraday_range": round(rng.uniform(0, 0.05), 3),
                    **market[session],
                }
                rows.append(
                    {
                        "ticker": ticker,
                        "date": day(session * 4),
                        "close": rng.choice(
                            ("12.5", " 7 ", "1e2", "1,204.50", "NaN", "1d", "", "1e999")
                        ),
                        "fear_greed_value": _maybe_corrupt(
                            rng, rng.randint(0, 100), None, rate=error_rate
                        ),
                        **{
                            k: _maybe_corrupt(rng, v, None, NAN, -INF, rate=error_rate)
                            for k, v in features.items()
                        },
                    }
                )
    rng.shuffle(rows)
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]


def generate_edge_case_panel(rng: random.Random) -> list[dict]:
    """Generate a dirty panel that includes tickers with a single row, constant values or missing volatility."""
    sessions = {
        "SPY": 330,
        "AAA": 330,
        "ÄB": 90,
        "FLAT": 90,
        "FEW": 6,
        "ONE": 1,
        "VOID": 3,
    }
    constant = dict.fromkeys(
        ("polygon_sentiment_mean", "volatility_21d", "parkinson_vol"), 0.1
    )
    overrides = {"FLAT": {**constant, "returns": 0.0}, "VOID": {"parkinson_vol": NAN}}
    return [
        {**row, **overrides.get(row["ticker"], {})}
        for row in generate_panel_rows(rng, sessions)
    ]


def write_word_lists(input_dir: Path) -> None:
    """Write the test lexicon and modifier tables."""
    append_input_rows(input_dir, "lexicon", LEXICON.items())
    append_input_rows(input_dir, "modifier_words", MODIFIERS.items())


def write_all_tables(input_dir: Path) -> None:
    """Write synthetic data for every input table."""
    rng = random.Random(7)
    quotes = [
        (
            rng.choice(("^VIX", "^TNX", "^vix")),
            day(rng.randint(-3, 220)),
            rng.uniform(1, 40),
        )
        for _ in range(900)
    ]
    archive = [
        (n, generate_timestamp_string(rng, range(-20, 80)), text(rng), n % 5 or None)
        for n in range(200)
    ]
    trends = [
        (day(7 * week - 3), 2020, _maybe_corrupt(rng, week, None, rate=0.2))
        for week in range(30)
    ]
    periods = [
        ("first", day(20), day(400)),
        ("overlapping", day(360), day(800)),
        ("one day", day(900), day(900)),
        ("backwards", day(60), day(40)),
    ]
    write_word_lists(input_dir)
    append_input_rows(input_dir, "price_bars", bars(rng))
    append_input_rows(input_dir, "news_pages", news_pages(rng))
    append_input_rows(input_dir, "posts", posts(rng))
    append_input_rows(input_dir, "post_archive", archive)
    append_input_rows(
        input_dir, "fear_greed_payloads", generate_fear_greed_payloads(rng)
    )
    append_input_rows(
        input_dir,
        "search_trends",
        [*trends, *[(date, 2021, 99) for date, _, _ in trends[20:]]],
    )
    append_input_rows(input_dir, "crisis_periods", periods)
    append_input_rows(input_dir, "saved_panel", generate_edge_case_panel(rng))
    append_input_rows(
        input_dir,
        "index_closes",
        [
            (n, *quote[:2], _maybe_corrupt(rng, quote[2], None, NAN))
            for n, quote in enumerate(quotes)
        ],
    )
