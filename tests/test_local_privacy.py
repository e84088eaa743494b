"""Check that randomized response is exact at flip probability 0 or 1, unbiased otherwise, and stores no raw codes."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.support import assert_rows, collect_by_key, read_rows
from veilframe.operators.local_privacy import UnaryEncoding, estimate_counts, randomize
from veilframe.plans import labour
from veilframe.runtime import create_local_table
from veilframe.sources import store
from veilframe.sources.quarantine import read_load

SEED = "made up for the tests"


def reports(spark, codes, encoding):
    return randomize(
        create_local_table(spark, enumerate(codes), "id int, code int"),
        "id",
        "code",
        encoding,
        SEED,
    )


def true_slots(tables):
    codes = {
        row["rec_num"]: row["noc_43"] or 0 for row in read_rows(tables, "labour_survey")
    }
    slots = {key: code for key, code in codes.items() if 0 <= code < 44}
    return slots, set(codes) - set(slots)


@pytest.mark.parametrize("slots", [3, 44, 130])
@pytest.mark.parametrize("flip", [0, 1])
def test_deterministic_flips_yield_one_hot_vector_or_complement(spark, flip, slots):
    def expected_bits(slot):
        return [int(position == slot) ^ flip for position in range(slots)]

    encoded = reports(
        spark, [slots - 1, None, slots, -1], UnaryEncoding(slots, flip)
    ).select("id", "bits")
    assert_rows(
        encoded,
        [(0, expected_bits(slots - 1)), (1, expected_bits(0)), (2, None), (3, None)],
    )


@pytest.mark.parametrize("flip", [0, 1])
def test_decoding_recovers_exact_counts_for_deterministic_flips(spark, flip):
    encoding = UnaryEncoding(44, flip)
    estimates = estimate_counts(
        reports(spark, [12, 12, 12, 1, 1, None], encoding), [], encoding
    )
    assert_rows(
        estimates.select("slot", "estimate"),
        [(s, {0: 1, 1: 2, 12: 3}.get(s, 0)) for s in range(44)],
    )


@pytest.mark.parametrize(
    "job", [labour.ldp_encode, labour.ldp_decode, labour.ldp_occupation_study]
)
@pytest.mark.parametrize("flip", [0.5, -0.1, 1.1])
def test_rejects_invalid_flip_probabilities(spark, tiny, job, flip):
    with pytest.raises(ValueError):
        job(spark, tiny, flip_probability=flip)


def test_bits_flip_independently_at_configured_rate(spark, small, output):
    slots, rejected_ids = true_slots(small)
    encoded = collect_by_key(
        labour.ldp_encode(spark, small, output=output, seed=SEED), "rec_num"
    )
    assert set(encoded) == set(slots)
    flips = (
        np.array([row.bits for row in encoded.values()])
        != np.eye(44)[[slots[key] for key in encoded]]
    )
    assert np.abs(flips.mean(axis=0) - 0.05).max() < 1 / math.sqrt(len(flips))
    assert (~flips.any(axis=1)).mean() == pytest.approx(
        0.95**44, abs=1.3 / math.sqrt(len(flips))
    )
    assert np.abs(np.corrcoef(flips.T) - np.eye(44)).max() < 5 / math.sqrt(len(flips))

    stored_reports = read_load(spark, f"{output}/reports")
    assert (
        rejected_ids
        and set(collect_by_key(stored_reports.quarantined, "rec_num")) == rejected_ids
    )
    assert stored_reports.accepted.columns == ["rec_num", "bits", "reason"]


def test_estimates_are_close_to_true_counts(spark, small, output):
    slots, rejected_ids = true_slots(small)
    study = collect_by_key(
        labour.ldp_occupation_study(spark, small, output=output, seed=SEED), "slot"
    )
    true_counts = Counter(slots.values())
    assert {slot: row[1:3] for slot, row in study.items()} == {
        slot: (len(slots), true_counts[slot]) for slot in range(44)
    }
    errors = np.array([row.estimate - row.actual for row in study.values()])
    assert math.sqrt((errors**2).mean()) == pytest.approx(
        math.sqrt(len(slots) * 0.05 * 0.95) / 0.9, rel=0.4
    )
    assert study[0].epsilon == pytest.approx(2 * math.log(19))
    assert_rows(
        store.read_published(spark, f"{output}/rejected_codes"), [(len(rejected_ids),)]
    )


def test_malformed_reports_are_quarantined(spark, make_tables, output):
    valid = [1] + [0] * 43
    bit_vectors = [
        valid,
        None,
        [],
        valid[:43],
        valid + [0],
        valid[:43] + [2],
        valid[:43] + [-1],
        valid[:43] + [None],
    ]
    rows = [
        {"report_id": report_id, "bits": bits}
        for report_id, bits in enumerate(bit_vectors)
    ]
    estimates = labour.ldp_decode(
        spark, make_tables(ldp_reports=rows * 2), output=output
    )
    assert_rows(
        estimates.drop("estimate"),
        [(None, slot, 1, bit) for slot, bit in enumerate(valid)],
    )
    assert set(
        collect_by_key(
            store.read_published(spark, f"{output}/invalid_reports"), "report_id"
        )
    ) == set(range(1, 8))
