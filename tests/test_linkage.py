"""Tests of record linkage against a known ground truth. All customer data is synthetic."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, count, permutations
from random import Random

import pytest

from martwright.definitions import with_common_terms
from martwright.plans.identity.link_model import score_links
from martwright.plans.identity.moves import (
    MOVE_WINDOW_DAYS,
    build_move_blocks,
    expand_move_pairs,
)
from martwright.plans.identity.queries import customer_record_linkage
from martwright.plans.identity.registrations import build_links_and_stays
from tests.support import assert_matches_sql, make_export_rows, create_df, write_dataset

COUNTRIES = ["Ard", "Bel", "Cor", "Dun"]
RELOCATION_CASES = (
    "new_city",
    "emigrant",
    "typo_and_new_city",
    "new_city_beside_namesake",
)
MATCH_CASES = ("capitals", "typo", "typo_and_new_street", *RELOCATION_CASES)
NON_MATCH_CASES = ("namesake", "housemate", "placeholder")


class SyntheticPopulation:
    """Synthetic stored customers, some paired with a labeled match or non-match in the export."""

    def __init__(self, size: int) -> None:
        self.random, self.ids = Random(0), count(1)
        self.customers = []
        self.lines = []
        self.records = []
        self.doubles = []
        self.first_names = [self._word(3) for _ in range(size // 4)]
        for case_type in [None] * size + [*MATCH_CASES, *NON_MATCH_CASES] * 25:
            self._add_person(case_type)

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "mart_country": [
                (country_id, name, 1) for country_id, name in enumerate(COUNTRIES)
            ],
            "mart_product": [
                (product_id, f"Item {product_id}", "1", product_id)
                for product_id in range(8)
            ],
            "mart_customer": self.customers,
            "mart_order_detail": self.lines,
            "export_lines": make_export_rows({"f.tsv": self.records}),
        }

    def add_stay(
        self, name: str, country_id: int, city_id: int, product_id: int, year: int
    ) -> int:
        customer_id = next(self.ids)
        self.customers.append(
            (
                customer_id,
                *name.split(),
                f"{customer_id} Quay",
                f"City {city_id}",
                country_id,
            )
        )
        self.lines += [
            (next(self.ids), customer_id, product_id, day, 1)
            for day in self._days(year)
        ]
        return customer_id

    def _word(self, num_syllables: int) -> str:
        choice = self.random.choice
        return "".join(
            choice("bdfgklmnprstv") + choice("aeiou") for _ in range(num_syllables)
        ).title()

    def _home(self, country_id: int, city_id: int) -> tuple[str, str, int]:
        return (
            f"{next(self.ids)} Quay",
            f"City {city_id % 40}",
            country_id % len(COUNTRIES),
        )

    def _days(self, year: int) -> list[date]:
        return [
            date(year, month, 1) + timedelta(self.random.randrange(60))
            for month in (1, 6, 11)
        ]

    def _add_person(self, case_type: str | None) -> None:
        first_name = self.random.choice(self.first_names)
        last_name = self._word(4)
        if case_type == "placeholder":
            first_name, last_name = "Cash", "Customer"
        country_id, city_id, product_id = (self.random.randrange(n) for n in (4, 40, 8))
        customer_id = next(self.ids)
        location = self._home(country_id, city_id)
        self.customers.append((customer_id, first_name, last_name, *location))
        self.lines += [
            (next(self.ids), customer_id, product_id, day, 1)
            for day in self._days(2024)
        ]
        if case_type is None:
            return

        if case_type == "new_city_beside_namesake":
            namesake_id = next(self.ids)
            order_dates = self._days(2024) + self._days(2025)
            self.customers.append(
                (
                    namesake_id,
                    first_name,
                    last_name,
                    *self._home(country_id, city_id + 2),
                )
            )
            self.lines += [
                (next(self.ids), namesake_id, product_id, day, 1) for day in order_dates
            ]

        name = f"{first_name} {last_name}"
        misspelled_name = f"{first_name} {last_name[:3]}x{last_name[4:]}"
        name, (address, export_city, export_country_id) = {
            "capitals": (name.upper(), location),
            "typo": (misspelled_name, location),
            "typo_and_new_street": (misspelled_name, self._home(country_id, city_id)),
            "new_city": (name, self._home(country_id, city_id + 1)),
            "typo_and_new_city": (misspelled_name, self._home(country_id, city_id + 1)),
            "new_city_beside_namesake": (name, self._home(country_id, city_id + 1)),
            "emigrant": (name, self._home(country_id + 1, city_id)),
            "namesake": (name, self._home(country_id, city_id + 1)),
            "housemate": (f"{self._word(3)} {self._word(4)}", location),
            "placeholder": (name, self._home(country_id, city_id)),
        }[case_type]
        product_name = f"Item {product_id if case_type in MATCH_CASES else self.random.randrange(8)}"
        customer_fields = (
            f"{name}|{address}|{export_city}|{COUNTRIES[export_country_id]}|North"
        )
        for day in self._days(2024 if case_type == "namesake" else 2025):
            self.records.append(
                f"{customer_fields}|{product_name}|c|d|1|1|{day:%Y%m%d}"
            )
        self.doubles.append((case_type, customer_id, (name, address)))


def test_links_typos_and_moves_but_not_namesakes(spark, tmp_path):
    population = SyntheticPopulation(2000)
    rows = customer_record_linkage(
        spark, write_dataset(tmp_path, **population.tables())
    ).collect()
    clusters = defaultdict(list)
    for row in rows:
        clusters[row.person_id].append(row.customer_id or (row.name, row.address))
    linked_pairs = {
        frozenset(pair)
        for cluster in clusters.values()
        for pair in combinations(cluster, 2)
    }

    labeled_pairs = defaultdict(set)
    for case_type, *pair in population.doubles:
        labeled_pairs[case_type].add(frozenset(pair))
    link_rate = {
        case_type: len(linked_pairs & labeled_pairs[case_type])
        / len(labeled_pairs[case_type])
        for case_type in labeled_pairs
    }
    assert min(link_rate[case_type] for case_type in MATCH_CASES) >= 0.9
    assert max(link_rate[case_type] for case_type in NON_MATCH_CASES) == 0
    assert sum(
        len(linked_pairs & labeled_pairs[case_type]) for case_type in MATCH_CASES
    ) >= 0.98 * len(linked_pairs)


def test_detects_move_despite_many_intervening_stays(spark, tmp_path):
    population = SyntheticPopulation(2000)
    new_country_id = len(COUNTRIES)
    add_stay = population.add_stay
    expected_clusters = [
        [
            add_stay("Wyn Quixley", new_country_id, 1, 0, 2016),
            add_stay("Wyn Quixley", new_country_id, 2, 0, 2020),
        ],
        [
            add_stay("Joz Hazwick", 0, 1, 0, 2016),
            add_stay("Joz Hazwick", 0, 2, 0, 2020),
        ],
        [
            add_stay("Yew Chejwy", new_country_id, city_id, 0, 2020 - 2 * city_id)
            for city_id in range(7)
        ],
    ]
    unrelated_ids = [
        add_stay("Wyn Quixley", 1, city_id, 1, 2018) for city_id in range(6)
    ]
    unrelated_ids += [
        add_stay(f"Joz Hazwic{suffix}", 1, city_id, 1, 2018)
        for city_id, suffix in enumerate("abcdef")
    ]
    tables = population.tables()
    tables["mart_country"].append((new_country_id, "Eyot", 1))
    rows = customer_record_linkage(spark, write_dataset(tmp_path, **tables)).collect()
    person_ids = {row.customer_id: row.person_id for row in rows}
    assert [
        {person_ids[customer_id] for customer_id in ids} for ids in expected_clusters
    ] == [{ids[0]} for ids in expected_clusters]
    assert [person_ids[customer_id] for customer_id in unrelated_ids] == unrelated_ids


def test_block_scoring_matches_pairwise_scoring(spark):
    rng, rows = Random(1), []
    names = ["ann lee"] * 6 + ["ann lea"] * 2 + ["ann leu", "bob stone"]
    for record_id in range(150):
        location = (
            rng.choice(COUNTRIES),
            f"City {rng.randrange(8)}",
            f"{record_id} Quay",
        )
        favourite = rng.choice([None, 1, 1, 1, 2, 3])
        early_day = 20 * rng.randrange(15)
        last_day = early_day + rng.choice([0, MOVE_WINDOW_DAYS + 20, 90])
        rows.append(
            (
                record_id,
                rng.choice(names),
                *location,
                favourite,
                float(early_day),
                last_day,
            )
        )
    rows += [
        (n, f"{n:x}" * 3, "Ard", "City 0", "", 4, None, None) for n in range(256, 400)
    ]
    base_schema = (
        "id long, spelling string, country string, city string, address string"
    )
    people_df = create_df(
        spark, rows, f"{base_schema}, favourite long, early_day double, last_day int"
    )
    links_df, stays_df = build_links_and_stays(people_df)
    _, scored_blocks_df = score_links(links_df, build_move_blocks(stays_df), people_df)

    pairs = []
    for new, old in permutations(stays_df.where("spelling = as_written").collect(), 2):
        has_ended = max(old.last_day - MOVE_WINDOW_DAYS, old.early_day) < new.early_day
        has_moved = (old.country, old.city) != (new.country, new.city)
        if has_ended and has_moved and old.spelling[:3] == new.spelling[:3]:
            evidence = "move" if old.spelling == new.spelling else "move_with_typo"
            pairs.append(
                (new.id, old.id, evidence, old.country != new.country, True, 1)
            )
    base_schema = (
        "id long, other_id long, evidence string, abroad boolean, backwards boolean"
    )
    _, scored_pairs_df = score_links(
        links_df, create_df(spark, pairs, f"{base_schema}, pairs int"), people_df
    )

    actual, expected = (
        sorted(moves_df.select("id", "other_id", "probability").collect())
        for moves_df in (expand_move_pairs(scored_blocks_df, stays_df), scored_pairs_df)
    )
    assert (
        scored_blocks_df.count()
        < scored_blocks_df.groupBy().sum("pairs").first()[0]
        == len(pairs)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], 1e-9, 0
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_assigns_one_person_id_per_customer(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    profiles_sql = """
        SELECT 'stored' AS source, customer_id, name, address, city,
               coalesce(country, '') AS country
        FROM named_customers LEFT JOIN mart_country USING (country_id)
        UNION
        SELECT 'exported', NULL, name, address, city, country FROM records
    """
    result_df = customer_record_linkage(spark, data_dir)
    assert_matches_sql(
        result_df.drop("person_id"), data_dir, with_common_terms(profiles_sql)
    )
    stored_ids = defaultdict(list)
    for row in result_df.collect():
        stored_ids[row.person_id] += [row.customer_id] if row.source == "stored" else []
    max_stored_id = max((max(ids) for ids in stored_ids.values() if ids), default=0)
    for person_id, ids in stored_ids.items():
        assert person_id == min(ids) if ids else person_id > max_stored_id
