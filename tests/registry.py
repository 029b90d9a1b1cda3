"""Job functions of the plan modules, by name."""

from __future__ import annotations

import inspect

from filingspark.plans import analysis, annual, checks, cover, documents, exports, portal, trends

MODULES = [cover, exports, annual, portal, checks, analysis, documents, trends]


def jobs() -> dict:
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (name.startswith("_") or not inspect.isfunction(fn)
                    or getattr(fn, "__module__", "").split(".")[0] != "filingspark"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out.setdefault(name, fn)
    return out
