"""Full licence texts, and notices that go over several lines."""

import textwrap
from pathlib import Path

import pytest

from ingot.llm import licenses

FOLDER = Path(licenses.__file__).parent / "license_texts"


@pytest.fixture(scope="module")
def text():
    return lambda name: (FOLDER / f"{name}.txt").read_text(encoding="utf-8")


def test_every_full_text_is_found_however_it_is_wrapped(make_docs, text):
    names = sorted(path.stem for path in FOLDER.glob("*.txt"))
    assert {"MIT", "BSD-3-Clause", "Apache-2.0", "GPL-3.0"} <= set(names)
    # Owner lines stay lines of their own.
    wrap = lambda t: "\n\n".join(p if "opyright (" in p or "opyright [" in p else textwrap.fill(p, 60) for p in t.split("\n\n"))
    docs = make_docs([(i, t) for i, name in enumerate(names) for t in [text(name)]] + [(100 + i, wrap(text(name))) for i, name in enumerate(names)])
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).where("whole").collect()}
    assert got == {(i + more, name) for i, name in enumerate(names) for more in (0, 100)}


def test_copies_with_title_owner_and_other_marks(make_docs, text):
    # Made-up owners.
    bsd = text("BSD-3-Clause").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ").replace("the University", "Somebody Ltd").replace("REGENTS", "COPYRIGHT HOLDERS")
    notice = "/*\n * Copyright 2020 Somebody\n *\n * Licensed under the Apache\n * License, Version 2.0.\n */\nint x;"
    docs = make_docs([(1, "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + text("MIT")), (2, "BSD 3-Clause License\n\nCopyright (c) 2020, Somebody Ltd\nAll rights reserved.\n\n" + bsd),
                      (3, notice.replace("int x;", "\nint x;")), (4, "Read me first.\n\n" + text("MIT")), (5, text("Apache-2.0").partition("END OF TERMS")[0]), (6, text("MIT")[:200])])
    got = {tuple(r) for r in licenses.find_licenses(docs).collect()}
    assert got == {(1, "MIT", True, 0), (2, "BSD-3-Clause", True, 0), (3, "Apache-2.0", False, 0), (4, "MIT", False, 0), (5, "Apache-2.0", True, 0)}
