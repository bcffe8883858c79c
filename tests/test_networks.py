import json
from dataclasses import replace

import numpy as np
import pytest

from riskloom.models import layers
from riskloom.operators.batches import to_numpy
from riskloom.operators.scaling import Scaler

IDENTITY_SCALER = Scaler(np.zeros(3), np.ones(3))


def assert_early_stopping(history, max_epochs: int) -> None:
    best_epoch = int(history.val_loss.to_numpy().argmin()) + 1
    assert history.epoch_no.tolist() == list(
        range(1, min(best_epoch + 3, max_epochs) + 1)
    )
    assert history.epoch_no[history.is_best].tolist() == [best_epoch]
    assert (history[["train_loss", "val_loss"]] > 0).all(axis=None)


def test_lstm_forward_matches_reference_and_backward_can_skip_input_gradient():
    rng = np.random.default_rng(0)
    params = layers.init_params("lstm", 3, 4, rng)
    x = rng.normal(size=(5, 9, 3))
    hidden = cell = np.zeros((9, 4))
    for x_t in x:
        i, f, g, o = np.hsplit(
            x_t @ params["kernel"] + hidden @ params["recurrent"] + params["bias"], 4
        )
        cell = layers.sigmoid(f) * cell + layers.sigmoid(i) * np.tanh(g)
        hidden = layers.sigmoid(o) * np.tanh(cell)
    output, backward = layers.lstm(params, x, steps=5)
    assert output[-1] == pytest.approx(hidden, abs=1e-12)
    (dx, expected_grads), (skipped_dx, grads) = backward(output, True), backward(
        output, False
    )
    assert (
        dx.shape == x.shape
        and skipped_dx is None
        and all((grads[name] == expected_grads[name]).all() for name in params)
    )
