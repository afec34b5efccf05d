"""Parsers and report layouts on hand-written upload lines.

Every line here is made up for the tests, including the deliberately
broken ones.
"""

import datetime as dt

import pytest

from kith.operators import ages
from kith.sources import reports, text

FRIEND_LINES = [
    (1, "10\t11,12,13"),
    (2, ""),                       # blank: skipped
    (3, "11\t10,12,\r"),          # trailing comma and carriage return
    (4, "12"),                     # id alone: empty list
    (5, "13\t"),                   # tab and nothing: empty list
    (6, "14\t1,2\t3"),            # third field
    (7, "user15\t1,2"),           # non-numeric user
    (8, "16\t1, 2"),              # blank inside an entry
    (9, "17\t1,2x"),              # letter after an id
    (10, "18\t-1,2"),             # minus sign
    (11, "19\t1,,2"),             # empty between commas
    (12, "20\t007,20,20"),        # leading zero, self-loop, repeat
    (13, "10\t13,12"),            # a later line for user 10 replaces line 1
]

PROFILE_LINES = [
    (101, "1,Ada,L,1 Elm,Austin,ST,01234,US,ada1,1/15/1990"),
    (102, "2,Ben,L,2 Elm,Boise,ST,0,US,ben2,"),               # nine fields: rejected
    (103, '3,Cy,L,"3 Elm, Apt 2",Camden,ST,0,US,cy3,2/29/2000'),  # quote holds a comma: eleven
    (104, " 4 ,Dee,L,4 Elm,Dover,ST,0,US,dee4,2/30/1991"),   # padded id, impossible date
    (105, "x5,Eli,L,5 Elm,Erie,ST,0,US,eli5,3/1/1995"),      # id with a letter
    (106, "6,,L,6 Elm,Fargo,ST,0,US,fay6,02/03/1966\r"),     # empty name, zero-padded month
    (107, "7,Gus,L,7 Elm,Gary,ST,0,US,gus7,1987-04-13"),     # ISO date: NULL, row kept
    (108, "1,Ada,L,1 Elm,Austin,ST,01234,US,ada1,1/16/1990"),  # later correction
    (109, "8,Hal:Jr,L,8 Elm,Hilo,ST,0,US,hal8,7/7/77"),      # colon in name, two-digit year
]


@pytest.fixture(scope="module")
def friend_lines(spark):
    return spark.createDataFrame([(i, "f.txt", line) for i, line in FRIEND_LINES],
                                 "line_id bigint, file_name string, line string")


@pytest.fixture(scope="module")
def profile_lines(spark):
    return spark.createDataFrame([(i, "p.txt", line) for i, line in PROFILE_LINES],
                                 "line_id bigint, file_name string, line string")


def test_read_adjacency(friend_lines):
    got = {r.user_id: (list(r.friends), r.line_id) for r in text.read_adjacency(friend_lines).collect()}
    assert got == {10: ([13, 12], 13), 11: ([10, 12], 3), 12: ([], 4), 13: ([], 5),
                   20: ([7, 20, 20], 12)}


def test_quarantine_reasons(friend_lines):
    got = {r.line_id: r.reason for r in text.quarantine_adjacency_lines(friend_lines).collect()}
    assert got == {6: "too_many_fields", 7: "bad_user_id", 8: "bad_friend_id",
                   9: "bad_friend_id", 10: "bad_friend_id", 11: "bad_friend_id"}


def test_sanitize_scrubs_entries(friend_lines):
    got = {r.line_id: list(r.friends) for r in text.sanitize_lists(friend_lines).collect()}
    assert got[8] == [1, 2] and got[9] == [1, 2] and got[10] == [1, 2] and got[11] == [1, 2]
    assert got[12] == [7, 20, 20] and got[5] == []
    assert 6 not in got and 7 not in got and 4 not in got


def test_read_profiles(profile_lines):
    got = {r.user_id: r for r in text.read_profiles(profile_lines).collect()}
    assert set(got) == {1, 4, 6, 7, 8}
    assert got[1].birth_date == dt.date(1990, 1, 16) and got[1].line_id == 108
    assert got[1].zip == "01234"
    assert got[4].birth_date is None and got[4].first_name == "Dee"
    assert got[6].first_name == "" and got[6].birth_date == dt.date(1966, 2, 3)
    assert got[7].birth_date is None
    assert got[8].first_name == "Hal:Jr" and got[8].birth_date is None


def test_profile_quarantine(profile_lines):
    got = {r.line_id: r.reason for r in text.quarantine_profile_lines(profile_lines).collect()}
    assert got == {102: "field_count", 103: "field_count", 105: "bad_user_id"}


def test_text_age_report_matches_entries_by_text(spark):
    lines = spark.createDataFrame(
        [(1, "f", "1\t2,02,3,9"), (2, "f", "2\t1"), (3, "f", "5\t")],
        "line_id bigint, file_name string, line string")
    profs = spark.createDataFrame(
        [(10, "p", "1,Ada,L,1 Elm,Austin,ST,0,US,a,1/1/2000"),
         (11, "p", "2,Ben,L,2 Elm,Boise,ST,0,US,b,1/1/1990"),
         (12, "p", "3,Cy,L,3 Elm,Camden,ST,0,US,c,2/30/1991")],
        "line_id bigint, file_name string, line string")
    rows = {r.user_id: r for r in ages.text_keyed_age_report(
        text.raw_list_entries(lines), text.keyed_profiles(profs), dt.date(2021, 2, 28)).collect()}
    # entries 2 (age 31), "02" (no such key: repeats 31), 3 (no valid date: repeats 31),
    # 9 (no profile: repeats 31); user 3 has a profile but no list, so only its id is set
    assert rows[1].avg_friend_age == pytest.approx(31.0)
    assert rows[2].avg_friend_age == pytest.approx(21.0)
    assert rows[3].first_name is None and rows[3].avg_friend_age is None
    assert 5 not in rows


def test_layouts(spark):
    pairs = spark.createDataFrame([(1, 2, [3, 4, 10], 3)],
                                  "user_a bigint, user_b bigint, common array<bigint>, n_common bigint")
    assert [r.line for r in reports.render(pairs, "pairs").collect()] == ["1, 2\t\t3, 4, 10"]
    assert [r.line for r in reports.render(pairs, "pair").collect()] == ["1  2\t3,4,10"]
    top = pairs.selectExpr("1 as rank", "*")
    assert [r.line for r in reports.render(top, "top").collect()] == ["1, 2\t\t3\t[3, 4, 10]"]
    details = spark.createDataFrame(
        [(1, 2, [(3, "Cy", "Camden"), (4, "Dee", "Dover")])],
        "user_a bigint, user_b bigint, details array<struct<user_id:bigint,first_name:string,city:string>>")
    assert [r.line for r in reports.render(details, "details").collect()] == [
        "1  2\t[ Cy: Camden, Dee: Dover]"]
    rows = spark.createDataFrame(
        [(1, 1, "Ada", 31, "1 Elm", "Austin", "ST", 92 / 3), (2, 8, None, None, None, None, None, None)],
        "rank bigint, user_id bigint, first_name string, age int, address string, city string, "
        "state string, avg_friend_age double")
    assert sorted(r.line for r in reports.render(rows, "unsorted").collect()) == [
        "1\tAda,31,1 Elm,Austin,ST,30.666666", "8\t"]
    assert [r.line for r in reports.render(rows.limit(1), "ranked").collect()] == [
        "Ada\tAda,31,1 Elm,Austin,ST,30.666666"]


def test_write_refuses_existing_folder(spark, tmp_path):
    pairs = spark.createDataFrame([(1, 2, [3], 1)],
                                  "user_a bigint, user_b bigint, common array<bigint>, n_common bigint")
    target = str(tmp_path / "report")
    reports.write_report(pairs, target, "pairs")
    with pytest.raises(Exception):
        reports.write_report(pairs, target, "pairs")
    back = reports.parse_pairs(reports.read_lines(spark, target)).collect()
    assert [(r.user_a, r.user_b, list(r.common), r.n_common) for r in back] == [(1, 2, [3], 1)]


def test_ids_and_line_ends_are_read_strictly(spark):
    """One carriage return is dropped, not two; an id too large for a BIGINT stops nothing."""
    rows = ["5\t6,7\r", "8\t9\r\r", "10\t99999999999999999999,11", "99999999999999999999\t1"]
    lines = spark.createDataFrame([(k, "f", t) for k, t in enumerate(rows)], "line_id bigint, file_name string, line string")
    assert [r.user_id for r in text.read_adjacency(lines).collect()] == [5]
    assert text.quarantine_adjacency_lines(lines).count() == 3
    assert {r.user_id: r.friends for r in text.sanitize_lists(lines).collect()} == {5: [6, 7], 8: [9], 10: [11]}


def test_ids_go_up_to_the_largest_bigint(spark):
    largest, listed = (1 << 63) - 1, ",".join(str(10**18 + k) for k in range(50_000))
    rows = [f"{largest}\t{largest},007", f"{largest + 1}\t1", f"7\t{largest + 1}", f"1999999999999999999\t{listed}"]
    lines = spark.createDataFrame([(k, "f", t) for k, t in enumerate(rows)], "line_id bigint, file_name string, line string")
    found = {r.user_id: r.friends for r in text.read_adjacency(lines).collect()}
    assert found == {largest: [largest, 7], 1999999999999999999: [10**18 + k for k in range(50_000)]}
    assert [r.line_id for r in text.quarantine_adjacency_lines(lines).orderBy("line_id").collect()] == [1, 2]
    assert {r.user_id: len(r.friends) for r in text.sanitize_lists(lines).collect()} == {largest: 2, 7: 0, 1999999999999999999: 50_000}
    people = [f"{n},Ann,Lee,1 Elm,Hilo,ST,0,US,ann,7/7/1977" for n in (largest, largest + 1)]
    profiles = spark.createDataFrame([(k, "f", t) for k, t in enumerate(people)], "line_id bigint, file_name string, line string")
    assert [r.user_id for r in text.read_profiles(profiles).collect()] == [largest]
    assert [r.line_id for r in text.quarantine_profile_lines(profiles).collect()] == [1]


def test_text_files_load_in_order(spark, tmp_path):
    expected = []
    for name in ("b.txt", "a.txt", "c.txt"):
        (tmp_path / name).write_text("".join(f"{k}\t{k + 1}\n" for k in range(5 if name == "a.txt" else 2000)))
    for name in ("a.txt", "b.txt", "c.txt"):
        expected += [(name, line) for line in (tmp_path / name).read_text().splitlines()]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # several blocks a file
    try:
        found = text.load_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line_id for r in found] == list(range(1, len(expected) + 1))
    assert [(r.file_name, r.line) for r in found] == expected


def test_folder_keeps_relative_names_and_line_numbers(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "x+1%.txt").write_bytes("one\n\nthree\r\nfoür\rfive".encode())
    (tmp_path / "y.txt").write_bytes(b"1\t2,3\n")
    (tmp_path / "empty.txt").write_bytes(b"")
    found = text.load_folder(spark, str(tmp_path)).orderBy("file_name", "line_number").collect()
    lines = ["one", "", "three", "foür", "five"]
    assert [tuple(r) for r in found] == [("a b/x+1%.txt", i, line) for i, line in enumerate(lines, 1)] + [("y.txt", 1, "1\t2,3")]
