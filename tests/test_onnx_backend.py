"""The ONNX inference backend, with a tiny hand-built model and tokenizer."""

from __future__ import annotations

import struct
import tempfile

import pytest

from botsift.operators.sentiment import OnnxBackend, analyze_sentiment, sentiment_logits

# Made-up vocabulary for the test tokenizer.
VOCAB = ["[PAD]", "[UNK]", "a", "b", "c", "love", "awful"]
# Weights of the test model: logits = (sum of token ids) * WEIGHTS.
WEIGHTS = [1.0, 0.5, -1.0]


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _field(num: int, payload: bytes | int | str) -> bytes:
    if isinstance(payload, int):
        return _varint(num << 3) + _varint(payload)
    data = payload.encode() if isinstance(payload, str) else payload
    return _varint(num << 3 | 2) + _varint(len(data)) + data


def _value_info(name: str, elem_type: int, dims: list) -> bytes:
    shape = b"".join(_field(1, _field(1, d) if isinstance(d, int) else _field(2, d)) for d in dims)
    tensor_type = _field(1, elem_type) + _field(2, shape)
    return _field(1, name) + _field(2, _field(1, tensor_type))


def _node(op: str, inputs: list[str], outputs: list[str], attrs: bytes = b"") -> bytes:
    return b"".join(_field(1, i) for i in inputs) + b"".join(_field(2, o) for o in outputs) + _field(4, op) + attrs


def tiny_model_bytes() -> bytes:
    """ONNX model: logits = ReduceSum(float(input_ids), axis 1) @ WEIGHTS, opset 13."""
    cast = _node("Cast", ["input_ids"], ["f"], _field(5, _field(1, "to") + _field(3, 1) + _field(20, 2)))
    reduce = _node("ReduceSum", ["f", "axes"], ["s"])
    matmul = _node("MatMul", ["s", "w"], ["logits"])
    axes = _field(1, 1) + _field(2, 7) + _field(8, "axes") + _field(9, struct.pack("<q", 1))
    weights = _field(1, 1) + _field(1, 3) + _field(2, 1) + _field(8, "w") + _field(9, struct.pack("<3f", *WEIGHTS))
    graph = (_field(1, cast) + _field(1, reduce) + _field(1, matmul) + _field(2, "g")
             + _field(5, axes) + _field(5, weights)
             + _field(11, _value_info("input_ids", 7, ["n", "l"]))
             + _field(12, _value_info("logits", 1, ["n", 3])))
    return _field(1, 8) + _field(7, graph) + _field(8, _field(1, "") + _field(2, 13))


@pytest.fixture(scope="module")
def onnx_files():
    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import WhitespaceSplit

    folder = tempfile.mkdtemp(prefix="onnx-", dir="/tmp")
    tok = Tokenizer(WordLevel({w: i for i, w in enumerate(VOCAB)}, unk_token="[UNK]"))
    tok.pre_tokenizer = WhitespaceSplit()
    tok.save(f"{folder}/tokenizer.json")
    with open(f"{folder}/model.onnx", "wb") as f:
        f.write(tiny_model_bytes())
    return OnnxBackend(f"{folder}/model.onnx", f"{folder}/tokenizer.json")


def test_onnx_logits_with_truncation_and_padding(spark, onnx_files):
    rows = [(1, "a b"), (2, "c"), (3, " ".join(["b"] * 600)), (4, None), (5, "zzz a")]
    df = spark.createDataFrame(rows, "row_id long, text string").repartition(3)
    got = {r["row_id"]: r["logits"] for r in sentiment_logits(df, onnx_files, batch_size=2).collect()}
    ids = {"a": 2, "b": 3, "c": 4}
    expected_sums = {1: ids["a"] + ids["b"], 2: ids["c"], 3: 512 * ids["b"], 4: 0, 5: 1 + ids["a"]}
    for row_id, total in expected_sums.items():
        assert got[row_id] == pytest.approx([total * w for w in WEIGHTS], rel=1e-6)


def test_onnx_backend_in_the_sentiment_pipeline(spark, onnx_files):
    df = spark.createDataFrame([(1, "a"), (2, "c c")], "row_id long, text string")
    out = {r["row_id"]: r for r in analyze_sentiment(df, onnx_files).collect()}
    assert out[1]["predicted_sentiment"] == "negative" and out[2]["predicted_sentiment"] == "negative"
    assert sum(out[1]["sentiment_scores"].values()) == pytest.approx(1.0)


def test_model_files_shipped_to_executors(spark, onnx_files):
    shipped = OnnxBackend.shipped_with(spark, onnx_files.model_path, onnx_files.tokenizer_path)
    assert shipped.shipped and "/" not in shipped.model_path
    df = spark.createDataFrame([(1, "a b")], "row_id long, text string")
    got = sentiment_logits(df, shipped).first()["logits"]
    assert got == pytest.approx([5 * w for w in WEIGHTS], rel=1e-6)
