"""A small feed-forward network in NumPy: (Linear, LeakyReLU, Dropout)* and a linear head.

This is the per-task kernel of distributed training and scoring: Spark partitions the rows,
each task runs these functions on its Arrow batches, and Spark combines the results.
Parameters travel as one flat float64 vector so they can be averaged with a Spark aggregation.
"""

from __future__ import annotations

import numpy as np

LEAK = 0.01


def layer_shapes(n_in: int, hidden: tuple[int, ...], n_out: int) -> list[tuple[int, int]]:
    sizes = [n_in, *hidden, n_out]
    return [(sizes[i], sizes[i + 1]) for i in range(len(sizes) - 1)]


def n_params(shapes) -> int:
    return sum(a * b + b for a, b in shapes)


def unpack(vec: np.ndarray, shapes) -> list[tuple[np.ndarray, np.ndarray]]:
    out, i = [], 0
    for a, b in shapes:
        w = vec[i : i + a * b].reshape(a, b)
        i += a * b
        bias = vec[i : i + b]
        i += b
        out.append((w, bias))
    return out


def pack(params) -> np.ndarray:
    return np.concatenate([np.concatenate([w.ravel(), b.ravel()]) for w, b in params])


def init(shapes, seed: int) -> np.ndarray:
    """Kaiming-normal weights for leaky units, zero biases."""
    rng = np.random.default_rng(seed)
    gain = np.sqrt(2.0 / (1.0 + LEAK**2))
    params = [(rng.normal(0.0, gain / np.sqrt(a), size=(a, b)), np.zeros(b)) for a, b in shapes]
    return pack(params)


def leaky(z):
    return np.where(z > 0, z, LEAK * z)


def leaky_grad(z):
    return np.where(z > 0, 1.0, LEAK)


def forward(x: np.ndarray, params, dropout: float = 0.0, rng=None):
    """Logits and the cached pre-activations, activations and dropout masks."""
    acts, pres, masks = [x], [], []
    h = x
    for w, b in params[:-1]:
        z = h @ w + b
        a = leaky(z)
        if dropout > 0 and rng is not None:
            m = (rng.random(a.shape) >= dropout) / (1.0 - dropout)
            a = a * m
        else:
            m = None
        pres.append(z)
        masks.append(m)
        acts.append(a)
        h = a
    w, b = params[-1]
    return h @ w + b, (acts, pres, masks)


def hidden_activations(x: np.ndarray, params) -> list[np.ndarray]:
    """Each hidden layer's output after the leaky activation (dropout off)."""
    out, h = [], x
    for w, b in params[:-1]:
        h = leaky(h @ w + b)
        out.append(h)
    return out


def softplus(x):
    return np.logaddexp(0.0, x)


def weighted_bce(z: np.ndarray, y: np.ndarray, pos_weight: np.ndarray) -> np.ndarray:
    """Per-element ``w*y*softplus(-z) + (1-y)*softplus(z)``."""
    return pos_weight * y * softplus(-z) + (1.0 - y) * softplus(z)


def backward(dz: np.ndarray, params, cache):
    """Gradients of the parameters for the gradient ``dz`` of the loss at the logits."""
    acts, pres, masks = cache
    grads = [None] * len(params)
    g = dz
    for li in range(len(params) - 1, -1, -1):
        w, _ = params[li]
        grads[li] = (acts[li].T @ g, g.sum(axis=0))
        if li > 0:
            g = g @ w.T
            if masks[li - 1] is not None:
                g = g * masks[li - 1]
            g = g * leaky_grad(pres[li - 1])
    return grads


class Adam:
    def __init__(self, size: int, lr: float = 1e-3, b1: float = 0.9, b2: float = 0.999, eps: float = 1e-8):
        self.m = np.zeros(size)
        self.v = np.zeros(size)
        self.t = 0
        self.lr, self.b1, self.b2, self.eps = lr, b1, b2, eps

    def step(self, vec: np.ndarray, grad: np.ndarray) -> np.ndarray:
        self.t += 1
        self.m = self.b1 * self.m + (1 - self.b1) * grad
        self.v = self.b2 * self.v + (1 - self.b2) * grad * grad
        mh = self.m / (1 - self.b1**self.t)
        vh = self.v / (1 - self.b2**self.t)
        return vec - self.lr * mh / (np.sqrt(vh) + self.eps)


def train_local(
    x: np.ndarray, y: np.ndarray, vec: np.ndarray, shapes, pos_weight: np.ndarray,
    batch: int = 1024, lr: float = 1e-3, dropout: float = 0.0, seed: int = 0, opt: Adam | None = None,
) -> tuple[np.ndarray, float]:
    """One pass of mini-batch Adam over the local rows; returns new parameters and loss sum.

    Pass ``opt`` to go on with the moments of earlier rows.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    opt = opt or Adam(len(vec), lr)
    loss_sum = 0.0
    k = y.shape[1]
    for start in range(0, len(x), batch):
        idx = order[start : start + batch]
        xb, yb = x[idx].astype(np.float64), y[idx]
        params = unpack(vec, shapes)
        z, cache = forward(xb, params, dropout, rng)
        loss_sum += float(weighted_bce(z, yb, pos_weight).sum()) / k
        p = 1.0 / (1.0 + np.exp(-z))
        dz = (pos_weight * yb * (p - 1.0) + (1.0 - yb) * p) / (len(idx) * k)
        grads = backward(dz, params, cache)
        vec = opt.step(vec, pack(grads))
    return vec, loss_sum


def deeplift_rescale(x: np.ndarray, background: np.ndarray, params, block: int = 64, row_block: int = 256):
    """Attributions of the first logit by the DeepLIFT rescale rule, averaged over the background.

    For each input row and background row, every hidden unit gets the multiplier
    ``(f(zx) - f(zb)) / (zx - zb)`` (its slope where the gap is tiny); multipliers chain back to
    the inputs through the weights, and the attribution is ``(x - b) * multiplier``. Averaging
    over the background, the attributions of a row sum to ``logit(x) - mean(logit(b))``.
    Work is blocked over rows and background so memory stays bounded.
    """
    n, d = x.shape
    phi = np.zeros((n, d))
    if len(background) == 0:
        return phi * np.nan
    hidden = params[:-1]
    w_out = params[-1][0][:, 0]
    if not hidden:
        # A linear model: each input's share is its weight times its gap to the background mean.
        return (x - background.mean(axis=0)) * w_out

    def pre_acts(v):
        zs, h = [], v
        for w, b in hidden:
            z = h @ w + b
            zs.append(z)
            h = leaky(z)
        return zs

    zb_all = pre_acts(background)
    for r0 in range(0, n, row_block):
        xr = x[r0 : r0 + row_block]
        zx = pre_acts(xr)
        acc = np.zeros_like(xr)
        for b0 in range(0, len(background), block):
            bb = background[b0 : b0 + block]
            zb = [z[b0 : b0 + block] for z in zb_all]
            mults = []
            for zxi, zbi in zip(zx, zb):
                dzv = zxi[:, None, :] - zbi[None, :, :]
                da = leaky(zxi)[:, None, :] - leaky(zbi)[None, :, :]
                slope = leaky_grad(zxi)[:, None, :]
                mults.append(np.where(np.abs(dzv) > 1e-9, da / np.where(np.abs(dzv) > 1e-9, dzv, 1.0), slope))
            g = np.broadcast_to(w_out, mults[-1].shape) * mults[-1]
            for li in range(len(hidden) - 1, -1, -1):
                w = hidden[li][0]
                g = g @ w.T
                if li > 0:
                    g = g * mults[li - 1]
            diff = xr[:, None, :] - bb[None, :, :]
            acc += (diff * g).sum(axis=1)
        phi[r0 : r0 + row_block] = acc / len(background)
    return phi


def logits(x: np.ndarray, params) -> np.ndarray:
    z, _ = forward(x, params)
    return z
