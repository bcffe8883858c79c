"""A sequential neural network with its input scaler, serialised as a table with one row per weight matrix row."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.models import layers
from riskloom.operators.scaling import Scaler

# Matrix multiplication handles the trailing rows of an unaligned input differently, which changes their low-order bits.
# Padding to a fixed size that is a multiple of every SIMD width gives identical inputs identical scores.
SCORING_BATCH_SIZE = 192

WEIGHT_SCHEMA = pa.schema(
    [
        ("weight_id", pa.int64()),
        ("network", pa.string()),
        ("layer_no", pa.int32()),
        ("layer_kind", pa.string()),
        ("param", pa.string()),
        ("row_no", pa.int32()),
        ("weights", pa.list_(pa.float64())),
    ]
)


@dataclass(frozen=True)
class Layer:
    """A network layer. ``dropout`` is the fraction of its outputs that is zeroed during training."""

    kind: str
    params: layers.Params
    dropout: float = 0.0


@dataclass(frozen=True)
class Network:
    layers: list[Layer]
    scaler: Scaler

    @classmethod
    def initial(
        cls,
        layer_specs: Sequence[tuple[str, int | None, float]],
        scaler: Scaler,
        seed: int,
    ) -> "Network":
        """Randomly initialise a network from (kind, units, dropout) specs. Units of None means the feature count."""
        rng = np.random.default_rng(seed)
        widths = [
            len(scaler.mean),
            *(units or len(scaler.mean) for _, units, _ in layer_specs),
        ]
        new_layers = [
            Layer(kind, layers.init_params(kind, n_inputs, units, rng), dropout)
            for (kind, _, dropout), n_inputs, units in zip(
                layer_specs, widths, widths[1:]
            )
        ]
        return cls(new_layers, scaler)

    @classmethod
    def from_table(cls, table: pa.Table, name: str, scaler: Scaler) -> "Network":
        rows = (
            table.filter(pc.field("network") == name)
            .to_pandas()
            .sort_values(["layer_no", "row_no"])
        )
        if rows.empty:
            raise ValueError(f"the weight table holds no network named {name!r}")
        params_by_layer = defaultdict(dict)
        for (layer_no, kind, param), group in rows.groupby(
            ["layer_no", "layer_kind", "param"]
        )["weights"]:
            matrix = np.vstack(group.to_list())
            params_by_layer[layer_no, kind][param] = (
                matrix if param in ("kernel", "recurrent") else matrix[0]
            )
        return cls(
            [Layer(kind, params) for (_, kind), params in params_by_layer.items()],
            scaler,
        )

    def to_table(self, name: str) -> pa.Table:
        rows = [
            (name, layer_no, layer.kind, param, row_no, row)
            for layer_no, layer in enumerate(self.layers)
            for param, values in layer.params.items()
            for row_no, row in enumerate(np.atleast_2d(values).astype(np.float64))
        ]
        return pa.table([range(len(rows)), *zip(*rows)], schema=WEIGHT_SCHEMA)

    def weights(self) -> np.ndarray:
        """Return all parameters as one flat vector."""
        return np.concatenate(
            [
                values.ravel()
                for layer in self.layers
                for values in layer.params.values()
            ]
        )

    def with_weights(self, weights: np.ndarray) -> "Network":
        """Return a copy whose parameters are views of ``weights``, so in-place updates to the vector apply to it."""
        sizes = [
            values.size for layer in self.layers for values in layer.params.values()
        ]
        chunks = iter(np.split(weights, np.cumsum(sizes)))
        new_layers = [
            replace(
                layer,
                params={
                    name: next(chunks).reshape(values.shape)
                    for name, values in layer.params.items()
                },
            )
            for layer in self.layers
        ]
        return replace(self, layers=new_layers)

    def forward(
        self,
        x: np.ndarray,
        steps: int | None = None,
        rng: np.random.Generator | None = None,
        momentum: float = 0.0,
    ) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """Run the forward pass on standardised (row, feature) or (row, step, feature) input. ``rng`` enables dropout.

        The last LSTM layer outputs only its final step. Returns the output and a backward function that maps the
        output gradient to the gradient of ``weights``.
        """
        last_lstm = max(
            (i for i, layer in enumerate(self.layers) if layer.kind == "lstm"),
            default=None,
        )
        if last_lstm is not None:
            x, steps = np.ascontiguousarray(x.swapaxes(0, 1)), steps or x.shape[1]
        tape = []
        for layer_no, layer in enumerate(self.layers):
            if layer.kind == "lstm":
                x, layer_backward = layers.lstm(layer.params, x, steps)
            elif layer.kind == "norm":
                x, layer_backward = layers.batch_norm(layer.params, x, momentum)
            else:
                x, layer_backward = layers.dense(layer.params, x, layer.kind)
            if layer_no == last_lstm:
                x = x[-1]
            mask = None
            if rng and layer.dropout:
                mask = (
                    rng.random(x.shape, dtype=np.float32) >= layer.dropout
                ) * x.dtype.type(1 / (1 - layer.dropout))
                x = x * mask
            tape.append((layer_no, layer_backward, mask))

        def backward(dy: np.ndarray) -> np.ndarray:
            chunks = []
            for layer_no, layer_backward, mask in reversed(tape):
                if mask is not None:
                    dy = dy * mask
                if layer_no == last_lstm:
                    dy = np.pad(dy[None], ((steps - 1, 0), (0, 0), (0, 0)))
                dy, grads = layer_backward(dy, layer_no > 0)
                params = self.layers[layer_no].params
                chunks[:0] = [
                    (
                        grads[name].ravel()
                        if name in grads
                        else np.zeros_like(params[name])
                    )
                    for name in params
                ]
            return np.concatenate(chunks)

        return x, backward

    def predict(self, standardized: np.ndarray, steps: int | None = None) -> np.ndarray:
        n = len(standardized)
        padded = np.pad(
            standardized,
            [(0, -n % SCORING_BATCH_SIZE)] + [(0, 0)] * (standardized.ndim - 1),
        )
        batches = np.split(padded, len(padded) // SCORING_BATCH_SIZE)
        return np.concatenate([self.forward(batch, steps)[0] for batch in batches])[:n]

    def reconstruction_errors(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean squared error between each standardised vector and its reconstruction."""
        standardized = self.scaler(vectors)
        return ((self.predict(standardized) - standardized) ** 2).mean(axis=1)

    def probabilities(
        self, sequences: np.ndarray, steps: int | None = None
    ) -> np.ndarray:
        """Predict a probability per (step, feature) sequence. A single-step sequence is repeated ``steps`` times."""
        return self.predict(self.scaler(sequences), steps)[:, 0]
