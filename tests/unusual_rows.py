"""Edge-case test data. All rows are synthetic, including the malformed ones."""

from datetime import datetime

from tests.rows import (
    BASE_URL,
    parse_utc,
    make_raw_observation,
    lines,
    build_listing_page,
)

NAN, INFINITY = float("nan"), float("inf")
DATA = "pr.data.0.Current"

_OBSERVATION_ROWS = [
    *(
        make_raw_observation("YEARS", year, "Q04", 5)
        for year in ("+2020", "-5", "0", "0001", "10000", "2147483647", "-2147483648")
    ),
    *(
        make_raw_observation("YEARS", year, "Q01", 6)
        for year in ("2147483648", "2019.0", "\t2019", "２０１９", "2019\n", "", None)
    ),
    *lines(
        "VALUES",
        [
            ".5",
            "5.",
            "-0.0",
            "+1e2",
            "1e999",
            "NaN",
            "Infinity",
            "1d",
            "0x1p3",
            "1\t",
            ".",
            "1e",
            "1_0",
        ],
    ),
    *(
        make_raw_observation("PERIODS", 2020, period, 7)
        for period in (" q01", "Q05", "a01", "A2020", "A", "A1\n", "", "Q1", None)
    ),
    *(
        make_raw_observation(series_id, 2020, "Q01", 8)
        for series_id in ("", "  ", "case", "CASE", "CASE\xa0", None)
    ),
    *lines("CONSTANT", [0.1] * 30, first_year=2018),
    *lines("ZEROS", [0, 0, 0, 0, 0, 3, 0, 0.1, 0.2, -0.3, 0, 0, -4, -8, 0, 1]),
    *lines("NO_SUM", [0.1, 0.2, -0.3, None, 1, 2, 3, 4, 4, 3, 2, 1]),
    *lines(
        "GAPS", [1, 2, None, 4, 5, 6, 7, None, None, None, None, None, 13, 90, 15, 16]
    ),
    *lines("HIGH_LEVEL", [1e6 + step % 3 for step in range(20)]),
    make_raw_observation("TIES", 2020, "Q01", 1, "r"),
    make_raw_observation("TIES", 2020, "Q01", 1, " z, ,q,z"),
    make_raw_observation("TIES", 2020, "Q01", 9, released=None),
    make_raw_observation(
        "TIES", 2020, "Q02", 9, "", released=None, loaded="2022-12-31T23:59:59.999999"
    ),
    make_raw_observation(
        "TIES", 2020, "Q03", 9, released="2022-06-01", loaded="2023-01-01"
    ),
    *(
        make_raw_observation(
            "RETURNS", 2020, "Q01", value, released=f"2023-0{month}-01"
        )
        for month, value in enumerate([1, 1, 2, 1], 1)
    ),
    # Quarters are first released out of order, so each has a different point-in-time history.
    *(
        make_raw_observation(
            "BACKFILL",
            2000 + step // 4,
            f"Q0{step % 4 + 1}",
            step * 7 % 10 + revision * (step % 3),
            released=f"2023-{1 + revision:02d}-{1 + step * 11 % 28:02d}",
        )
        for step in range(40)
        for revision in (step % 2, 2)
    ),
]

_FILE_CONTENTS = {
    f"cr/{DATA}": 'year\t series_id\tvalue\tperiod\r\r \t\r2001\t"X\t1\tQ01\r2002\tX',
    f"twice/{DATA}": "\n\nvalue\t\tvalue\tValue\tfootnote codes\t\n1\t2\t3\t4\t5\t6\t7\r\n\t\t \tx",
    f"header only/{DATA}": "series_id\tyear\tperiod\tvalue\tfootnote_codes\tnote.a,b`c",
    f"_hidden/../é+%41*[1]/{DATA}": "series_id\nodd address",
    f"marked/{DATA}": "\ufeffseries_id\tyear\nA\t2020",
    f"empty/{DATA}": "",
    f"blank/{DATA}": " \n\t\n",
    f"other/{DATA}.bak": "series_id\nnot a data file",
    "other/pr.class": " class code \tclass text\n01\tÉquipe \n\tno code",
    "other/pr.empty": "",
    "other/pr.a b.gz": "plain text despite its name",
}

_JSON_DOCUMENTS = [
    '{"data": [{"Year": 2013, "Population": "7"}, {"Year": "-5"}, {"Year": " 1"}, {"year": 1}, 5, null, [], "x"]}',
    '{"data": [{"Nation": "\\u00c5 \\"x\\"", "Population": {"a": [1]}, "Year": -7}, {"Population": 1e3}]}',
    '{"data": [{"Year": 2013}]} trailing',
    '{"data":[{"Year":2013}]},"end"] junk',
    r'{"data": ["{\"Year\": 1999}", "\u007b\u0022Year\u0022: 1998}", [{"Year": 1997}], {}, {"Year": 2013}]}',
    '{"data": [{"Year": 2013}]}{"data": []}',
    '{"data": [{"Year": 2013}]}, 1',
    '{"data": [{"Year": 2013}]',
    '[{"data": [{"Year": 2013}]}]',
    "{'data': [{'Year': 2013}]}",
    '{"Data": [{"Year": 2013}], "inner": {"data": [1]}}',
    '{"data": {"Year": 2013}}',
    '{"data": "[1]"}',
    '{"data": null}',
    '\n {"data": []}\n',
    '"{}"',
    "",
]

_FAILED_RESPONSES = [
    (None, None, None),
    (503, "  ", "error page"),
    (200, "", None),
    (None, " Timed out\n twice ", None),
]

_LISTING_PAGE = build_listing_page(
    ("1/2/2025 12:00 AM", "pr.class"),
    ("1/2/2025 12:59 pm", "pr.empty"),
    ("2/29/2025 1:00 PM", "pr.a b.gz"),
    ("1/2/2025 0:30 AM", "pr.hour0"),
    ("1/2/2025 13:00 PM", "pr.hour13"),
    ("1/2/2025 1:60 PM", "pr.minute60"),
    ("1/2/0000 1:00 PM", "pr.year0"),
    ("1/2/2025\n1:00\tPM", " pr.twice\t"),
    ("1/2/2024 1:00 PM", "pr.twice"),
    ("1/2/2024 1:00 PM", "PR.upper"),
)


def _make_download_attempt(file_name, modified_at, downloaded_at, http_status, status):
    return (
        file_name,
        f"{BASE_URL}other/{file_name}",
        parse_utc(modified_at),
        parse_utc(downloaded_at),
        http_status,
        status,
        None,
        None,
        "0" * 20,
    )


EDGE_CASE_ROWS = {
    "observations_raw": _OBSERVATION_ROWS,
    "series_raw": [
        (None,) * 11,
        (None, "X1", *(None,) * 9),
        ("GAPS ", " X1", "X2", "X3", "3", " y", "-", "+1999", "Q01", "2003", "Q04"),
        ("GAPS", "X9", "X2", "X3", "3", "U", "-", "1999", "Q01", "later", "Q04"),
        ("ZEROS", "", "X2", None, "", "s", None, "1e3", None, None, None),
    ],
    "sector_raw": [
        ("X1 ", " Made-up MANUFACTURING"),
        ("X1", "Another text"),
        ("X1", None),
        (None, "No code"),
    ],
    "class_raw": [("X2", " ")],
    "measure_raw": [("X3", None)],
    "code_lists_raw": [
        ("footnote", " z", None),
        ("footnote ", "q", "Wrong list"),
        ("sector", "", "Wrong list"),
    ],
    "population_raw": [
        (None, "Nameless", "2001", 5.9),
        (None, None, "2003", -5.9),
        (None, None, "2004", 3.0),
        (None, None, "0", 0.0),
        ("00", "First", " +2002", 7.0),
        ("00", None, "2002", 7.5),
        *(
            ("00", "First", "2015", population)
            for population in (NAN, INFINITY, 2.0**63, None)
        ),
    ],
    "population_responses": [
        (-1 - i, parse_utc("2020-01-01"), 204, body)
        for i, body in enumerate(_JSON_DOCUMENTS)
    ],
    "listing_pages": [
        (-1, f"{BASE_URL}other/", parse_utc("2025-03-01"), _LISTING_PAGE),
        (
            -2,
            f"{BASE_URL}other/",
            parse_utc("2025-03-01"),
            build_listing_page(("1/1/2030 1:00 AM", "pr.twice")),
        ),
        (
            -3,
            f"{BASE_URL}gone/",
            parse_utc("2025-03-01"),
            build_listing_page(("1/1/2020 1:00 AM", "pr.series")),
        ),
        (-4, f"{BASE_URL}gone/", parse_utc("2025-03-02"), None),
    ],
    "file_responses": [
        *(
            (BASE_URL + path, path.rpartition("/")[2], 200, body)
            for path, body in _FILE_CONTENTS.items()
        ),
        (
            f"{BASE_URL}download?id=7",
            "pr.series",
            299,
            "series_id\nnamed apart from its address",
        ),
        (f"{BASE_URL}other/pr.twice", "pr.twice", 200, None),
        (f"{BASE_URL}moved/{DATA}", DATA, 300, "series_id\nnot delivered"),
    ],
    # Each edge-case file replaces the previous version and follows a failed fetch. All share one timestamp.
    "file_fetches": [
        (
            2 * i + attempt - 100,
            f"{BASE_URL}watched/{DATA}",
            DATA,
            parse_utc("2025-01-01"),
            parse_utc("2024-12-01"),
            *response,
        )
        for i, body in enumerate(_FILE_CONTENTS.values())
        for attempt, response in enumerate(
            [
                _FAILED_RESPONSES[i % len(_FAILED_RESPONSES)],
                (200, "only a warning", body),
            ]
        )
    ],
    "ingestion_log": [
        _make_download_attempt(
            "pr.hour0", "2024-01-31T23:59", "2024-02-01T23:59", 200, "SUCCESS"
        ),
        _make_download_attempt("pr.hour0", "2023-01-01", "2024-03-01", 200, "SUCCESS"),
        _make_download_attempt("pr.hour0", None, "2024-03-01", 500, "FAILED"),
        *(
            _make_download_attempt("pr.hour13", None, "2024-03-01", status, "FAILED")
            for status in (None, 404, 404, 200)
        ),
        _make_download_attempt("pr.class", "2026-01-01", "2024-03-01", 200, "success"),
        _make_download_attempt("pr.empty", None, "2024-03-01", 200, "SUCCESS"),
    ],
    "incident_reviews": [
        (-1, "GAPS", 2003, "Q02", True, parse_utc("2024-01-01")),
        (-2, "GAPS", 2003, "Q02", False, parse_utc("2024-01-01")),
        (-3, "GAPS", 2003, "Q02", None, parse_utc("2025-01-01")),
    ],
    "events": [
        *(
            (-1, datetime(2024, 1, 5), 1, "view", value)
            for value in (NAN, INFINITY, None, 2.0, 2.0, 1.0)
        ),
        (-2, None, 1, "view", 1.0),
        (-3, datetime(2024, 1, 5), None, None, 1.0),
        # Data skew: one user and one event type account for most rows, with many tied timestamps.
        *(
            (step, datetime(2024, 1, 1 + step % 3), 2, "View", float(step * 37 % 101))
            for step in range(4000)
        ),
    ],
}
