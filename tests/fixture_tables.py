"""A small hand-checked rental shop used by the tests.

The names, titles and rentals are made up for the tests.  Eleven films in
three genres, two actors and five customers, chosen so that each rule of the
campaign shows: descending genre tie-breaks, recency tie-breaks between
actors, a film without cast (8), a film nobody rented (9), a customer with a
single genre (4) and one whose suggestions run out (2).
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from cinerank.sources.tables import SCHEMAS

FILMS = [
    (1, "ALPHA RUN", 1, [1, 2]),
    (2, "BRAVO-TWO", 1, [1]),
    (3, "CHARLIE'S WAR", 1, [2]),
    (4, "DELTA 9", 1, [2]),
    (5, "ECHO PARK", 1, [2]),
    (6, "FOXTROT", 2, [1]),
    (7, "GOLF DAY", 2, [2]),
    (8, "HOTEL 3RD", 2, []),
    (9, "INDIA INK", 2, [1]),
    (10, "JULIET", 3, [1]),
    (11, "KILO", 3, [1]),
]
CUSTOMER_FILMS = {1: [1, 1, 1, 6], 2: [2, 3, 6, 7], 3: [2, 2, 3, 4, 5, 10], 4: [8, 8],
                  5: [6, 7, 7, 2, 11]}
STAMP = dt.datetime(2020, 1, 1)


def rental_rows():
    rows, rid = [], 0
    for customer, films in CUSTOMER_FILMS.items():
        for film in films:
            rid += 1
            day = dt.datetime(2005, 6, rid)
            rows.append((rid, customer, 100 + film, day, None, day))
    return rows


def shop_tables(spark, rentals=None, extra_films=(), extra_inventory=(), extra_film_category=(),
                extra_film_actor=(), extra_actor=()):
    def make(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    film = [(f, t, None, 2005, 3, None, 90, "PG", None, STAMP) for f, t, _, _ in FILMS]
    return SimpleNamespace(
        rental=make("rental", rental_rows() if rentals is None else rentals),
        inventory=make("inventory", [(100 + f, f, 1, STAMP) for f, *_ in FILMS] + list(extra_inventory)),
        film=make("film", film + list(extra_films)),
        film_category=make("film_category", [(f, c, STAMP) for f, _, c, _ in FILMS]
                           + list(extra_film_category)),
        category=make("category", [(1, "Action", STAMP), (2, "Comedy", STAMP), (3, "Drama", STAMP)]),
        film_actor=make("film_actor", [(a, f, STAMP) for f, _, _, cast in FILMS for a in cast]
                        + list(extra_film_actor)),
        actor=make("actor", [(1, "ANN", "O'NEIL", STAMP), (2, "BOB", "STONE", STAMP)]
                   + list(extra_actor)),
    )
