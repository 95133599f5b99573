"""A small bidirectional LSTM that labels the text blocks of a page as main text or not.

It is trained here, on pages made by ``made_page``: random words in the containers that web pages
use for articles and for everything around them. The words carry no meaning, so the network learns
from tag paths, block shapes and the blocks before and after.
"""

from __future__ import annotations

import random
from functools import lru_cache

import numpy as np

from framelake.llm.html_blocks import FEATURES, blocks, features

HIDDEN = 16
#: Containers of main text and of what surrounds it: tag, and words for its class or id.
MAIN = ["article", "main", "div content", "div post", "div entry", "section story", "div article-body", "div text", "td content"]
ASIDE = [
    "nav", "nav menu", "header", "header site-header", "footer", "footer site-footer", "aside", "aside sidebar", "form", "form search",
    "div menu", "div navbar", "div sidebar", "div ad", "div ads", "div advert", "div advertisement", "div banner", "div promo", "div sponsored",
    "div cookie", "div cookie-notice", "div notice", "div consent", "div popup", "div comments", "section comments", "ul comment-list",
    "div comment", "ol comments", "div footer", "div header", "div related", "div share", "div social", "div breadcrumb", "div subscribe",
    "div newsletter", "div login", "div pagination", "div copyright",
]


def made_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A made-up page and the label of each of its blocks."""
    words = lambda low, high: " ".join("".join(rng.choices("abcdefghilmnoprstuéñü", k=rng.randint(1, 12))) for _ in range(rng.randint(low, high)))
    labels: list[bool] = []

    def around(kind: str) -> str:
        tag, _, name = kind.partition(" ")
        named = f' {rng.choice(["class", "class", "id"])}="{name}{rng.choice(["", "", " x" + str(rng.randint(1, 99))])}"' if name else ""
        n = rng.randint(1, 5)
        labels.extend([False] * n)
        inner = rng.choice(["<p>{}</p>", "<div>{}</div>", '<li><a href="/x">{}</a></li>', '<p><a href="/x">{}</a></p>', "<p><b>{}</b></p>"])
        text = "".join(inner.format(words(1, rng.choice([3, 12, 40]))) for _ in range(n))
        if n == 1 and rng.random() < 0.7:
            text = words(1, 30)
        return f"<{tag}{named}>{text}</{tag}>"

    some = lambda most: "".join(around(rng.choice(ASIDE)) for _ in range(rng.randint(0, most)))
    labels.append(False)
    page = f"<html><head><title>{words(1, 12)}</title></head><body>" + some(4)
    if rng.random() < 0.85:
        tag, _, name = rng.choice(MAIN[:2] if rng.random() < 0.5 else MAIN).partition(" ")
        page += f'<{tag} class="{name}">' if name else f"<{tag}>"
    else:
        tag = ""
    if rng.random() < 0.8:
        labels.append(True)
        page += f"<h1>{words(1, 25)}</h1>"
    for _ in range(rng.choice([1, 3, 8, 15])):
        if rng.random() < 0.1:
            page += around(rng.choice(ASIDE))
        labels.append(True)
        kind = rng.choice(["<p>{}</p>"] * 6 + ["<p><b>{}<br>", "<h2>{}</h2>", "<li>{}</li>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<div>{}</div>"])
        page += kind.format(words(1, rng.choice([4, 30, 120])))
    page += (f"</{tag}>" if tag else "") + some(4)
    return page + "</body></html>" * (rng.random() < 0.9), labels


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _pass(x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states along axis 0 of ``x`` (steps, pages, features); ``mask`` is 0 beyond a page's end."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    inputs, out, kept = x @ w, np.zeros((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        gates = inputs[t] + h @ u
        i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g, m = np.tanh(gates[:, 3 * HIDDEN :]), mask[t][:, None]
        new = f * c + i * g
        kept.append((h, c, i, f, o, g, new, m))
        c = m * new
        h = out[t] = m * (o * np.tanh(new))
    return out, kept


def _back(x: np.ndarray, u: np.ndarray, kept: list, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the two weight matrices, given those of the hidden states."""
    dh = dc = 0.0
    steps, du = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(u)
    for t in reversed(range(len(x))):
        h, c, i, f, o, g, new, m = kept[t]
        dh, tanh = (above[t] + dh) * m, np.tanh(new)
        dc = dc * m + dh * o * (1 - tanh**2)
        steps[t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)], 1)
        du += h.T @ steps[t]
        dh, dc = steps[t] @ u.T, dc * f
    return x.reshape(-1, x.shape[2]).T @ steps.reshape(-1, 4 * HIDDEN), du


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), FEATURES), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


def _run(weights: list[np.ndarray], x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
    wf, uf, wb, ub, v = weights
    forward, kept_f = _pass(x, mask, wf, uf)
    backward, kept_b = _pass(x[::-1], mask[::-1], wb, ub)
    both = np.concatenate([forward, backward[::-1], np.ones((*x.shape[:2], 1), np.float32)], 2)
    return _sigmoid(both @ v), both, (kept_f, kept_b)


def labelled(weights: list[np.ndarray], pages: list[np.ndarray], at_once: int = 1 << 12) -> list[np.ndarray]:
    """Probability of main text for every block of every page; pages of like length run together."""
    out: list[np.ndarray] = [np.zeros(0)] * len(pages)
    order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
    while order:
        n = max(1, min(len(order), at_once // len(pages[order[-1]])))
        group, order = order[-n:], order[:-n]
        chance = _run(weights, *_padded([pages[k] for k in group]))[0]
        for column, k in enumerate(group):
            out[k] = chance[: len(pages[k]), column]
    return out


@lru_cache(maxsize=2)
def trained(seed: int = 1, batches: int = 150, size: int = 32) -> list[np.ndarray]:
    """Weights after training on ``batches`` times ``size`` made pages, by Adam on the log loss."""
    rng, draw = random.Random(seed), np.random.default_rng(seed)
    shapes = [(FEATURES, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN + 1,)]
    weights = [(draw.standard_normal(s) * 0.1).astype(np.float32) for s in shapes]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, batches + 1):
        made = [made_page(rng) for _ in range(size)]
        x, mask = _padded([features(blocks(page)) for page, _ in made])
        truth = np.zeros(x.shape[:2], np.float32)
        for k, (_, labels) in enumerate(made):
            truth[: len(labels), k] = labels
        chance, both, (kept_f, kept_b) = _run(weights, x, mask)
        error = (chance - truth) * mask / mask.sum()
        above = error[:, :, None] * weights[4][:-1]
        slopes = [*_back(x, weights[1], kept_f, above[:, :, :HIDDEN]), *_back(x[::-1], weights[3], kept_b, above[::-1, :, HIDDEN:])]
        slopes.append(np.einsum("tp,tph->h", error, both))
        rate = 0.01 if step < 0.7 * batches else 0.002
        for w, s, a, b in zip(weights, slopes, first, second):
            a += 0.1 * (s - a)
            b += 0.01 * (s * s - b)
            w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-7)
    return weights
