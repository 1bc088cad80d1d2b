"""Small edge-case datasets. All texts, replies and records are synthetic.

The data is skewed: company ``HOT`` has about half of every table's rows, many on one date. IDs exceed 32 bits.
"""

from __future__ import annotations

import math
import random
from datetime import date

from notchwork.functions.scale import RATING_SCALE

NAN, INF = math.nan, math.inf
COMPANIES = ["HOT", *(f"C{i}" for i in range(24))]
RATING_VALUES = [*RATING_SCALE, "AAA", "D", None, None, "NR", "bbb", "A ", ""]

WORDS = (
    "gain loss strong weak the and a I x_1 2024 café cafe\u0301 CAFÉ ΟΔΟΣ İstanbul 株式 \U0001d41a\U0001d41b "
    'ｚｚ \U0001f600 it\'s "quoted" back\\slash a,b nan merger Bond bond.'
).split()
WHITESPACE_SEPARATORS = [
    " ",
    " ",
    " ",
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\r",
    "\xa0",
    "\u2003",
    "\x85",
    "\u200b",
]

TOPIC_REPLIES = [
    None,
    "",
    "no labels here",
    "PRIMARY: 3\nCONFIDENCE: 0.8\nSECONDARY: none\nKEYWORDS: Bid, bid, debt",
    " PRIMARY: +07 \r\n\tCONFIDENCE: .5\r\nSECONDARY: 2\nSECONDARY: NONE\nKEYWORDS: a b,,\xa0c\xa0",
    "PRIMARY: 0\nKEYWORDS:",
    "PRIMARY: -13\nCONFIDENCE: 9e-1\nSECONDARY: -1",
    "PRIMARY: -14",
    "PRIMARY: 15\nPRIMARY: 1",
    "PRIMARY: 99999999999999999999",
    "PRIMARY: 7.\nCONFIDENCE: 1",
    "PRIMARY: ٣",
    "PRIMARY: 1PRIMARY:2\nCONFIDENCE: 85",
    "PRIMARY: 2\nCONFIDENCE: nan",
    "PRIMARY: 2\nCONFIDENCE: 1d",
    "CONFIDENCE: high",
    "primary: 4\nCONFIDENCE: 0.4",
    "PRIMARY: 5\rCONFIDENCE: 0.4",
    "PRIMARY: 5\nSECONDARY:",
]

_INVALID_JSON_OBJECTS = [
    None,
    "",
    "[]",
    "null",
    "{",
    "{} {}",
    "{}}",
    "Sure: {}",
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": NaN}',
]
DRAFT_REPLIES = {
    "article": [
        None,
        "",
        "  HEADLINE: Big  Déal\xa0Now\nSOURCE: The Daily\xa0Wire\nAUTHOR:\nCATEGORY: M&A\nARTICLE: One two.\n\nLost.",
        "HEADLINE: First\r\nHEADLINE: HEADLINE: Second\r\nARTICLE: a\xa0b\tc\r\n",
        "HEADLINE: Emptied\nARTICLE: text\nARTICLE:",
        "ARTICLE:\nStarts below.\n\nGoes on.\nHEADLINE: Comes last\nStray line",
        "HEADLINE: Indented\n ARTICLE: text",
    ],
    "profile": [
        *_INVALID_JSON_OBJECTS,
        "{}",
        '```json\n{"industry": "banking", "industry": "retail", "year_founded": 1999, "other": [1]}\n```',
        '{"size": 5, "country": "5", "region": null, "year_founded": "1999", "employee_count": 12.0}',
        '{"Sector": "x", "main_product": {"a": 1, "a": 2}, "employee_count": 9223372036854775808, "size": "\\u00e9"}',
        '{"year_founded": -9223372036854775808, "employee_count": true, "sector": ""}',
    ],
    "metrics": [
        *_INVALID_JSON_OBJECTS,
        '{"debt_ratio": 0, "operating_margin": 2e-1, "note": "x"}',
        '{"debt_ratio": 1.0, "operating_margin": 0.2}',
        '{"debt_ratio": "0.5", "debt_ratio": 1.5, "operating_margin": -0.2, "revenue": 100}',
        '{"debt_ratio": 0.5, "operating_margin": 0.2, "roa": null}',
        '{"debt_ratio": 0.5, "operating_margin": 0.2, "roe": "0.1"}',
        '{"debt_ratio": 0.5, "operating_margin": 0.2} Done.',
        '{"operating_margin": 0.2}',
    ],
    "rating": [
        *_INVALID_JSON_OBJECTS,
        '{"rating": "B-", "outlook": ""}',
        '{"rating": "AA", "outlook": "stable", "rationale": 7}',
        '{"rating": "A", "outlook": "watch", "rationale": "Two\\nlines, \\"quoted\\""}',
        '{"rating": "CCC", "outlook": "stable"}',
        '{"rating": "A", "outlook": null}',
        '{"rating": "A", "outlook": "stable"} Done.',
    ],
}

CSV_FILES = {
    ("news_articles", "a.csv"): [
        'text,"date",company_id,article_id,text,desk',
        '"a, ""b""\nc\\",2024-02-29,C1,A1,second,north',
        ' padded ,,"NA",null,,',
        "x,2023-02-29,C1,A2,,",
        "x,2024-1-01,C1,A3,,",
        'x,"2024-01-01\n",C1,A3,,',
        '"cut off,2024-01-01,C1,A4,,',
        '"a"b,2024-01-01,C1,A5,,',
        "x,2024-01-01,C1,A6,,,",
        "",
        '"' + 'long "" ' * 20_000 + '",2024-01-01,C1,A7,,',
    ],
    ("news_articles", "b.csv"): ["Date,text", "2024-01-01,x", "x"],
    ("news_articles", "c.csv"): [
        '"article_id,company_id,text,date',
        "A,C,x,2024-01-01",
    ],
    ("company_profiles", "a.csv"): [
        "company_id,industry,size,country,year_founded",
        *(
            f"C1,Bank ,,N/A,{year}"
            for year in ("1999.0", "+7", "1999.00", "1e3", " 7", "NaN", 2**63, -(2**63))
        ),
    ],
    ("credit_ratings", "a.csv"): [
        "rating,date,company_id",
        "bbb,2024-01-01,",
        "A,01/02/2024,C1",
        ",,",
    ],
    ("credit_ratings", "header_only.csv"): ["company_id,rating,date"],
    ("financial_metrics", "a.csv"): [
        "company_id,date,revenue,debt_ratio,current_ratio",
        *(
            f"C1,2024-01-01,{value},.5,1."
            for value in ("inf", "-inf", "+inf", "-1E+3", '"1,000"', "5%", "1d", "")
        ),
    ],
    ("memos", "a.csv"): ["", "", "a,b"],
}
