import random
import zlib
from dataclasses import astuple, replace

import numpy as np
import pytest

from burnshed.llm import quality, toxicity
from burnshed.llm.learning import SampleLimits, collect_labelled_sample, sigmoid
from burnshed.llm.queries import quality_scores, toxicity_scores
from tests.helpers import (
    make_arrow_table,
    assert_frames_equal,
    write_input_file,
    make_df,
    compute_roc_auc,
    to_pandas,
)
from tests.llm.samples import documents, make_edge_case_rows, prose, rows_of, words

LABELS_SCHEMA = "doc_id bigint, label int"

# Made-up insults used as test data.
INSULTS = ["grumblewort", "snarkle", "fizzwit", "plonkhead", "wazzock"]


def rude(count, seed):
    rng = random.Random(seed)
    tokens = prose(count, seed).split(" ")
    for insult in rng.sample(INSULTS, 2):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def junk(count, seed):
    tokens = words(count, seed)
    variants = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(word for word in tokens[:8] for _ in range(12)),
    ]
    return variants[seed % len(variants)]


def examples(make_positive, seeds):
    """Return (id, text, label) rows. Every fourth text comes from ``make_positive`` and is labelled 1."""
    return [
        (
            seed,
            (prose if seed % 4 else make_positive)(30 + seed % 200, seed),
            int(seed % 4 == 0),
        )
        for seed in seeds
    ]


def make_docs_and_labels(spark, rows, flip=False):
    return documents(spark, [row[:2] for row in rows], "lang"), make_df(
        spark, [(row[0], row[2] ^ flip) for row in rows], LABELS_SCHEMA
    )


def scores(model, spark, texts):
    return np.array(
        [
            row["score"]
            for row in rows_of(
                model.score(documents(spark, enumerate(texts))).orderBy("doc_id")
            )
        ]
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return toxicity.fit_toxicity_model(
        *make_docs_and_labels(spark, examples(rude, range(400)))
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    return quality.fit_quality_model(
        *make_docs_and_labels(spark, examples(junk, range(400)), flip=True)
    )


def test_toxicity_accuracy_on_held_out_texts(spark, toxicity_model):
    _, texts, labels = zip(*examples(rude, range(1_000, 1_400)))
    assert np.mean((scores(toxicity_model, spark, texts) >= 0.7) == labels) >= 0.99


def test_detects_insults_anywhere_in_long_text(spark, toxicity_model):
    tokens = words(100_000, 1)
    toxic_texts = [
        " ".join([*tokens[:pos], "Snarkle, FIZZWIT!", *tokens[pos:]])
        for pos in (0, 4_090, 4_095, 100_000)
    ]
    clean_score, *toxic_scores = scores(
        toxicity_model, spark, [" ".join(tokens), *toxic_texts]
    )
    assert clean_score < 0.3 and min(toxic_scores) > 0.7


def test_only_multi_word_kernels_learn_word_order():
    def make_sentence(seed):
        # A made-up toxic phrase that counts as harmless when its word order is reversed.
        phrase = ["snarkle", "you", "off"]
        tokens = words(10, seed)
        pos = random.Random(seed).randrange(10)
        return " ".join(
            [*tokens[:pos], *(phrase if seed % 2 else phrase[::-1]), *tokens[pos:]]
        ).encode()

    def held_out_accuracy(**overrides):
        model = toxicity._train(
            texts[:600],
            labels[:600],
            toxicity.ToxicitySettings(buckets=1 << 16, **overrides),
        )
        return np.mean((model.probabilities(texts[600:]) >= 0.5) == labels[600:])

    texts = list(map(make_sentence, range(800)))
    labels = np.float32(np.arange(800) % 2)
    assert held_out_accuracy() >= 0.95 and held_out_accuracy(widths=(1, 1, 1)) <= 0.6


def assert_gradients_match_finite_differences(gradients, loss, arrays):
    """Check each gradient against central finite differences of ``loss()``, perturbing ``arrays`` in place."""
    for gradient, values in zip(gradients, arrays, strict=True):
        for index in random.Random(0).choices(list(np.ndindex(values.shape)), k=25):
            values[index] += 1e-6
            loss_plus = loss()
            values[index] -= 2e-6
            loss_minus = loss()
            values[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-6
            )


def test_toxicity_scores_match_reference_across_block_boundaries(toxicity_model):
    noise = (
        np.random.default_rng(0)
        .normal(0, 0.05, toxicity_model.embeddings.shape)
        .astype(np.float32)
    )
    model = replace(toxicity_model, embeddings=toxicity_model.embeddings / 3 + noise)
    tokens = words(4_200, 2)
    texts = [
        b"",
        b"snarkle",
        *(
            " ".join([*tokens[:n], "wazzock snarkle", *tokens[n:]]).encode()
            for n in (4_090, 4_092)
        ),
    ]
    for prob, indices in zip(
        model.probabilities(texts),
        toxicity.compute_embedding_indices(texts, model.settings),
    ):
        vectors, logit = (
            np.array(
                [sum(model.embeddings[row] for row in word) for word in indices.T],
                float,
            ),
            model.bias[0],
        )
        for kernel_index, kernel in enumerate(model.kernels):
            responses = [
                np.vdot(kernel, vectors[start : start + 5])
                for start in range(len(vectors) - 4)
            ]
            for weight, response in zip(
                model.weights[:, kernel_index], sorted(responses, reverse=True)
            ):
                logit += weight * max(response + model.kernel_biases[kernel_index], 0)
        assert np.log(prob / (1 - prob)) == pytest.approx(logit, abs=1e-3)


def test_toxicity_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    labels = np.array([0.0, 1.0, 1.0])
    arrays = [
        rng.normal(0, 0.4, shape)
        for shape in ((3, 2, 6, 5, 4), (6, 5, 4), 6, (2, 6), 1)
    ]
    windows, kernels, biases, weights, bias = arrays

    def loss():
        logits = (
            np.maximum((windows * kernels).sum(axis=(3, 4)) + biases, 0) * weights
        ).sum(axis=(1, 2)) + bias
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    assert_gradients_match_finite_differences(
        toxicity.ToxicityModel(None, None, *arrays[1:]).gradients(windows, labels),
        loss,
        arrays,
    )


def test_out_of_fold_score_does_not_leak_own_label():
    _, texts, labels = zip(*examples(rude, range(60)))
    settings = toxicity.ToxicitySettings(buckets=1 << 14, least_steps=10)
    texts, labels, flipped = (
        [text.encode() for text in texts],
        np.float32(labels),
        np.arange(60) == 8,
    )
    before, after = (
        toxicity.compute_out_of_fold_scores(texts, targets, settings)
        for targets in (labels, labels * ~flipped)
    )
    assert before[flipped] == after[flipped] and (before != after).any()


def test_uses_default_threshold_without_lang_column(spark):
    docs, labels = make_docs_and_labels(spark, examples(rude, range(20)))
    screened = toxicity.screen_toxicity(
        docs.drop("lang"), labels, 0.6, toxicity.ToxicitySettings(least_steps=5)
    )
    assert {(row.lang, row.threshold) for row in screened.collect()} == {(None, 0.6)}


def test_quality_vectors_scores_and_gradients_match_reference(quality_model):
    texts = [prose(count, count).encode() for count in (1, 50, 4_300)]
    settings = quality.QualitySettings()
    expected_sums = np.zeros((settings.buckets, settings.dimensions), int)
    for text, prob in zip(texts, quality_model.probabilities(texts)):
        buckets = quality.hash_words_to_buckets([text], settings.buckets)[0]
        for positions, sign in quality.build_index_vector_entries(settings):
            for word, neighbour in (
                *zip(buckets, buckets[1:]),
                *zip(buckets[1:], buckets),
            ):
                expected_sums[word, positions[neighbour]] += sign
        vectors = quality_model.vectors[buckets].astype(float)
        mean = sum(vectors) / len(vectors)
        lag_similarities = [
            sum(a @ b for a, b in zip(vectors, vectors[lag:])) / len(vectors)
            for lag in (1, 2)
        ]
        features = 4 * np.array(
            [*mean, np.sqrt(mean @ mean), *lag_similarities, len(vectors) ** -0.5]
        )
        hidden, hidden_bias, output, bias = astuple(quality_model.network)
        units = zip(hidden.T, hidden_bias, output)
        logit = bias[0] + sum(
            weight * max(features @ unit + offset, 0) for unit, offset, weight in units
        )
        assert np.log(prob / (1 - prob)) == pytest.approx(
            logit / quality_model.temperature, abs=1e-3
        )
    assert np.array_equal(
        quality.compute_context_sums(iter([texts]), settings), expected_sums
    )

    layers = astuple(quality_model.network)
    inputs = np.random.default_rng(0).normal(0, 0.2, (9, len(features)))
    network = type(quality_model.network)(*layers)
    labels = np.arange(9) % 2
    assert_gradients_match_finite_differences(
        network.gradients(inputs, labels),
        lambda: np.mean(
            np.logaddexp(0, network.logits(inputs)) - labels * network.logits(inputs)
        ),
        layers,
    )


def test_long_texts_do_not_exhaust_sample_byte_budget(spark):
    rows = [
        *((n, f"text {n:05d}") for n in range(1_000)),
        *((-n, f"{n}" + "long " * 1_900) for n in range(1, 30)),
    ]
    labels = make_df(spark, [(n, n % 2) for n, _ in rows], LABELS_SCHEMA)
    assert (
        len(
            collect_labelled_sample(
                documents(spark, rows), labels, SampleLimits(text_bytes=10_000)
            )[0]
        )
        == 1_000
    )


def test_thresholds_are_calibrated_by_language(spark):
    cases = {
        "low": (0.1, 0.32),
        "high": (0.78, 0.95),
        "wide": (0.1, 0.9),
        None: (0.1, 0.2),
    }
    rows = [
        (2 * n + label, lang, score)
        for n, (lang, pair) in enumerate(cases.items())
        for label, score in enumerate(pair)
    ]
    scored = make_df(
        spark,
        [*rows, (99, "unlabelled", 0.5)],
        "doc_id bigint, lang string, score double",
    )
    labels = make_df(spark, [(n, n % 2) for n in range(8)], LABELS_SCHEMA)
    assert dict(toxicity.tune_language_thresholds(scored, labels, 0.5).collect()) == {
        "low": 0.3,
        "high": 0.8,
        "wide": 0.5,
    }
    regularized = toxicity.tune_language_thresholds(scored, labels, 0.5, inertia=4)
    assert dict(regularized.collect()) == {"low": 0.3, "high": 0.5, "wide": 0.5}


def test_quality_accuracy_on_held_out_texts(spark, quality_model):
    _, texts, is_junk = zip(
        *examples(junk, range(1_000, 1_400)),
        (0, prose(50_000, 0), 0),
        (0, junk(50_000, 0), 1),
    )
    probs = scores(quality_model, spark, texts)
    assert (
        np.mean((probs < 0.3) == is_junk) >= 0.99
        and np.mean((1 - probs - is_junk) ** 2) < 0.01
    )
    assert (
        probs[-2] > 0.9
        and probs[-1] < 0.1
        and not scores(quality_model, spark, [None, "", " \n"]).any()
    )


def test_word_vectors_reflect_context_regardless_of_partitioning(spark):
    docs = documents(
        spark, enumerate(["the cat sat", "the dog sat", "a sun rose", "cat", "sun"] * 4)
    )
    vectors = quality.build_word_vectors(docs)
    assert np.array_equal(vectors, quality.build_word_vectors(docs.coalesce(1)))
    cat, dog, sun = vectors[
        quality.hash_words_to_buckets([b"cat dog sun"], len(vectors))[0]
    ]
    assert cat @ dog > 0.35 > abs(cat @ sun)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert quality.fit_temperature(
        3 * logits, 1.0 * (rng.random(len(logits)) < sigmoid(logits))
    ) == pytest.approx(3, rel=0.1)


def test_sample_is_bounded_and_deduplicated(spark):
    rows = [
        *((n, f"text {n}") for n in range(300)),
        *((n, "copy") for n in range(300, 600)),
        (600, None),
        (None, "no id"),
    ]
    labels = [
        *((n, int(n > 310)) for n in range(601)),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    docs = documents(spark, rows)
    labels = make_df(spark, labels, LABELS_SCHEMA)
    texts, sample_labels = collect_labelled_sample(docs, labels, SampleLimits())
    assert len(texts) == 302 and {
        text for text, label in zip(texts, sample_labels) if label
    } == {b"text 0", b"copy", b""}
    assert (
        collect_labelled_sample(docs.coalesce(1), labels, SampleLimits(rows=20))[0]
        == texts[:20]
    )
    assert (
        collect_labelled_sample(
            docs, labels, SampleLimits(text_bytes=len(b"".join(texts[:9])))
        )[0]
        == texts[:9]
    )


@pytest.mark.parametrize(
    ("drop", "odd_one", "flip"),
    [(toxicity.drop_toxic, rude, False), (quality.drop_low_quality, junk, True)],
)
def test_filters_handle_edge_cases_and_column_name_collisions(
    spark, drop, odd_one, flip
):
    labelled_rows = examples(odd_one, range(1_000, 1_300))
    bad_rows = [(None, odd_one(60, 0)), (100, odd_one(60, 1))]
    columns = ("lang", "score", "row", "row_key", "rejected")
    docs = documents(
        spark,
        [*(row[:2] for row in labelled_rows), *make_edge_case_rows(), *bad_rows],
        *columns,
    ).replace("lang", None, "lang")
    kept_rows = [
        tuple(row)
        for row in drop(
            docs, make_docs_and_labels(spark, labelled_rows, flip)[1]
        ).collect()
    ]
    assert {row[2:] for row in kept_rows} == {(None, *columns[1:])} and not {
        row[:2] for row in kept_rows
    } & set(bad_rows)
    prose_rows = [
        row for row in make_edge_case_rows() if row[1] and row[1].endswith(".")
    ]
    assert sorted(
        (row[:2] for row in kept_rows if row[:2] in prose_rows), key=str
    ) == sorted(prose_rows, key=str)


@pytest.mark.parametrize("drop", [toxicity.drop_toxic, quality.drop_low_quality])
@pytest.mark.parametrize("count", [0, 3])
def test_filters_keep_all_rows_without_labels(spark, drop, count):
    assert (
        drop(
            documents(spark, [(n, junk(20, n)) for n in range(count)], "lang"),
            make_df(spark, [], LABELS_SCHEMA),
        ).count()
        == count
    )


@pytest.mark.parametrize(
    ("job", "folds", "remainder", "threshold"),
    [(toxicity_scores, 3, 1, 0.7), (quality_scores, 5, 0, 0.3)],
)
def test_jobs_ignore_held_out_labels_and_metadata_columns(
    spark, tmp_path, job, folds, remainder, threshold
):
    rows = examples(lambda count, seed: junk(count, seed) + " snarkle", range(300))
    results = []
    held_out = [
        zlib.crc32(str(doc_id).encode()) % folds == remainder for doc_id, _, _ in rows
    ]
    for perturbed in (0, 1):
        docs = [
            (n, text, f"l{n * perturbed % 3}", f"s{n * perturbed}", n * perturbed)
            for n, text, _ in rows
        ]
        labels = [(n, *[label ^ (perturbed & held_out[n])] * 2) for n, _, label in rows]
        input_dir = tmp_path / str(perturbed)
        write_input_file(
            input_dir,
            "documents",
            make_arrow_table(
                docs,
                "doc_id long, text string, lang string, source string, n_chars long",
            ),
        )
        write_input_file(
            input_dir,
            "labels",
            make_arrow_table(labels, "doc_id long, quality int, toxic int"),
        )
        results.append(
            to_pandas(job(spark, str(input_dir))).sort_values("doc_id").iloc[:, :4]
        )
    assert_frames_equal(*results, ["doc_id"], tolerance=0)
    result = results[0]
    assert (
        result.held_out.tolist() == held_out
        and (result.predicted == (result.score >= threshold)).all()
    )
    assert (
        compute_roc_auc(
            np.array([row[2] for row in rows])[held_out], result.score[result.held_out]
        )
        > 0.98
    )
