"""A small hand-worked friendship graph with every kind of defect.

User 3 lists itself, 5 -> 1 is one-way, user 6 has an empty list, user 9
has no list row, user 12 has a NULL list, 13 repeats an id, and 99 and 8 have
no usable profile. The names and places are made up for the tests.
"""

import datetime as dt

LISTS = [
    (1, [2, 3, 4, 10]),
    (2, [1, 3, 4, 10]),
    (3, [1, 2, 3, 99, 4]),
    (4, [1, 2, 3]),
    (5, [99, 1]),
    (6, []),
    (7, [8]),
    (8, [7]),
    (10, [2, 1]),
    (11, [99]),
    (12, None),
    (13, [1, 1, 2]),
]

PROFILES = [
    (1, "Ada", "L", "1 Elm", "Austin", "ST", "0", "US", "u1", dt.date(1990, 1, 15)),
    (2, "Ben", "L", "2 Elm", "Boise", "ST", "0", "US", "u2", dt.date(1980, 2, 28)),
    (3, "Cy", "L", "3 Elm", "Camden", "ST", "0", "US", "u3", dt.date(2000, 2, 29)),
    (4, "Dee", "L", "4 Elm", "Dover", "ST", "0", "US", "u4", dt.date(1970, 12, 1)),
    (5, "Eli", "L", "5 Elm", "Erie", "ST", "0", "US", "u5", dt.date(1995, 3, 1)),
    (6, "Fay", "L", "6 Elm", "Fargo", "ST", "0", "US", "u6", dt.date(1966, 6, 6)),
    (7, "Gus", "L", "7 Elm", "Gary", "ST", "0", "US", "u7", dt.date(1977, 7, 7)),
    (9, "Ivy", "L", "9 Elm", "Irvine", "ST", "0", "US", "u9", dt.date(1999, 9, 9)),
    (10, "Jo", "L", "10 Elm", "Juneau", "ST", "0", "US", "u10", dt.date(1960, 10, 10)),
    (11, "Kit", "L", "11 Elm", "Kent", "ST", "0", "US", "u11", dt.date(2001, 11, 11)),
    (13, "Max", "L", "13 Elm", None, "ST", "0", "US", "u13", None),
]

AS_OF = dt.date(2021, 2, 28)

LIST_SCHEMA = "user_id bigint, friends array<bigint>"
PROFILE_SCHEMA = ("user_id bigint, first_name string, last_name string, address string, "
                  "city string, state string, zip string, country string, login string, "
                  "birth_date date")


def frames(spark):
    return (spark.createDataFrame(LISTS, LIST_SCHEMA),
            spark.createDataFrame(PROFILES, PROFILE_SCHEMA))
