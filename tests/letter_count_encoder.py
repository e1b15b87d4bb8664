"""A tiny made-up encoder for tests: counts of a few letters, unit length."""

import numpy as np

LETTERS = "aeiou"


def make_encoder():
    def predict(texts: np.ndarray) -> np.ndarray:
        out = np.array([[str(t).lower().count(ch) for ch in LETTERS] for t in texts], dtype=np.float32)
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)

    return predict
