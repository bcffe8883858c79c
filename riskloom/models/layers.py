"""Dense, batch normalisation and LSTM layers that operate on a single batch.

Each layer returns its output and a backward function that maps the output gradient to the input and parameter
gradients. The input gradient is None unless ``need_input_grad`` is set. Sequences have shape (step, row, unit).
"""

from collections.abc import Callable

import numpy as np

NORM_EPSILON = 0.001

Params = dict[str, np.ndarray]
Gradients = tuple[np.ndarray | None, Params]
LayerOutput = tuple[np.ndarray, Callable[[np.ndarray, bool], Gradients]]


def sigmoid(
    x: np.ndarray, out: np.ndarray | None = None, stretch: float = 1.0
) -> np.ndarray:
    """Compute stretch / (1 + exp(-stretch * x)) without allocating temporary arrays."""
    out = np.multiply(x, -stretch, out=out)
    with np.errstate(over="ignore"):
        np.exp(out, out=out)
    out += 1
    return np.divide(stretch, out, out=out)


def _tanh(x: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute tanh via exp, which NumPy evaluates three times as fast as tanh."""
    return np.subtract(sigmoid(x, out, stretch=2.0), 1, out=out)


def _flatten_to_2d(x: np.ndarray) -> np.ndarray:
    return x.reshape(-1, x.shape[-1])


def _matmul(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_flatten_to_2d(x) @ matrix).reshape(*x.shape[:-1], -1)


def _split_gates(x: np.ndarray, units: int) -> np.ndarray:
    """Return a (gate, row, unit) view of rows that hold four concatenated gates."""
    return x.reshape(-1, 4, units).swapaxes(0, 1)


def dense(params: Params, x: np.ndarray, activation: str) -> LayerOutput:
    """Apply a fully connected layer.

    For a sigmoid layer, the backward function expects the gradient with respect to the logits, which stays
    finite when the output saturates.
    """
    y = _matmul(x, params["kernel"])
    y += params["bias"]
    if activation == "relu":
        np.maximum(y, 0, out=y)
    elif activation == "sigmoid":
        y = sigmoid(y)
    elif activation != "linear":
        raise ValueError(f"unknown kind of layer: {activation!r}")

    def backward(dy: np.ndarray, need_input_grad: bool) -> Gradients:
        dy = dy * (y > 0) if activation == "relu" else dy
        gradients = {
            "kernel": _flatten_to_2d(x).T @ _flatten_to_2d(dy),
            "bias": _flatten_to_2d(dy).sum(axis=0),
        }
        return _matmul(dy, params["kernel"].T) if need_input_grad else None, gradients

    return y, backward


def batch_norm(params: Params, x: np.ndarray, momentum: float = 0.0) -> LayerOutput:
    """Apply batch normalisation (Ioffe and Szegedy 2015).

    A non-zero ``momentum`` selects training mode: the batch's mean and variance are used, and the running
    statistics are updated in place, with ``momentum`` as the weight of the new batch.
    """
    mean = params["mean"]
    variance = params["variance"]
    if momentum:
        mean = _flatten_to_2d(x).mean(axis=0)
        variance = _flatten_to_2d(x).var(axis=0)
        params["mean"] += momentum * (mean - params["mean"])
        params["variance"] += momentum * (variance - params["variance"])
    std = np.sqrt(variance + NORM_EPSILON)
    x_hat = (x - mean) / std

    def backward(dy: np.ndarray, need_input_grad: bool) -> Gradients:
        dgamma = _flatten_to_2d(dy * x_hat).sum(axis=0)
        dbeta = _flatten_to_2d(dy).sum(axis=0)
        dx = (
            params["gamma"]
            / std
            * (dy - (dbeta + x_hat * dgamma) / len(_flatten_to_2d(x)))
            if need_input_grad
            else None
        )
        return dx, {"gamma": dgamma, "beta": dbeta}

    return params["gamma"] * x_hat + params["beta"], backward


def lstm(params: Params, x: np.ndarray, steps: int) -> LayerOutput:
    """Apply an LSTM layer (Hochreiter and Schmidhuber 1997). A single-step input is repeated ``steps`` times."""
    recurrent = params["recurrent"]
    n_rows, units = x.shape[1], len(recurrent)
    # Each gate is stretch / (1 + exp(-stretch * z)), minus 1 for tanh. Folding that factor into the weights, which is
    # exact, and storing each gate contiguously lets all four activations be computed together.
    stretch = np.array([1, 1, 2, 1], dtype=x.dtype)[:, None, None]
    w_input, w_hidden, bias = (
        np.multiply(_split_gates(params[name], units), -stretch, order="C")
        for name in ("kernel", "recurrent", "bias")
    )
    gates = np.empty((steps, 4, n_rows, units), dtype=x.dtype)
    projected, scratch = np.empty((2, 4, n_rows, units), dtype=x.dtype)
    hidden, cell, cell_tanh = np.empty((3, steps + 1, n_rows, units), dtype=x.dtype)
    hidden[0] = cell[0] = 0
    bias = bias.repeat(n_rows, axis=1)
    for t, z in enumerate(gates):
        if t < len(x):
            np.add(np.matmul(x[t], w_input, out=projected), bias, out=projected)
        if t:
            np.add(np.matmul(hidden[t], w_hidden, out=z), projected, out=z)
        with np.errstate(over="ignore"):
            np.exp(z if t else projected, out=z)
        z += 1
        i, f, g, o = np.divide(stretch, z, out=z)
        g -= 1
        np.multiply(f, cell[t], out=cell[t + 1])
        cell[t + 1] += np.multiply(i, g, out=scratch[0])
        np.multiply(o, _tanh(cell[t + 1], out=cell_tanh[t]), out=hidden[t + 1])

    def backward(dy: np.ndarray, need_input_grad: bool) -> Gradients:
        dz = np.empty((steps, n_rows, 4 * units), dtype=x.dtype)
        dh, dc, product, complement = np.zeros((4, n_rows, units), dtype=x.dtype)

        def multiply_complement(
            value: np.ndarray, acc: np.ndarray, *factors: np.ndarray
        ) -> np.ndarray:
            """Multiply (1 - value) by ``acc`` and ``factors``, into a buffer that the next call overwrites."""
            np.subtract(1, value, out=complement)
            for factor in (*factors, complement):
                acc = np.multiply(acc, factor, out=product)
            return product

        for t in reversed(range(steps)):
            (i, f, g, o), gate_grads = gates[t], _split_gates(dz[t], units)
            dh += dy[t]
            dc += multiply_complement(np.square(cell_tanh[t], out=complement), dh, o)
            gate_grads[0] = multiply_complement(i, dc, g, i)
            gate_grads[1] = multiply_complement(f, dc, cell[t], f)
            gate_grads[2] = multiply_complement(np.square(g, out=complement), dc, i)
            gate_grads[3] = multiply_complement(o, dh, hidden[t + 1])
            if t:
                np.matmul(dz[t], recurrent.T, out=dh)
                dc *= f
        dz_flat = _flatten_to_2d(dz)
        gradients = {
            "kernel": _flatten_to_2d(x).T @ dz_flat,
            "recurrent": _flatten_to_2d(hidden[:-1]).T @ dz_flat,
            "bias": dz_flat.sum(axis=0),
        }
        return _matmul(dz, params["kernel"].T) if need_input_grad else None, gradients

    return hidden[1:], backward


def init_params(
    kind: str, n_inputs: int, units: int, rng: np.random.Generator
) -> Params:
    """Initialise a layer with Glorot-uniform kernels, orthogonal recurrent weights and a forget gate bias of 1."""
    if kind == "norm":
        return {
            "gamma": np.ones(units),
            "beta": np.zeros(units),
            "mean": np.zeros(units),
            "variance": np.ones(units),
        }
    width = 4 * units if kind == "lstm" else units
    limit = np.sqrt(6 / (n_inputs + width))
    params = {
        "kernel": rng.uniform(-limit, limit, (n_inputs, width)),
        "bias": np.zeros(width),
    }
    if kind == "lstm":
        params["recurrent"] = np.linalg.qr(rng.standard_normal((width, units))).Q.T
        params["bias"][units : 2 * units] = 1
    return params
