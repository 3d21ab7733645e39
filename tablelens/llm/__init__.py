"""Preparation of text corpora for language-model training: filtering, de-duplication,
decontamination, secret scans, web-archive and HTML handling, language identification and packing.

Each module holds one operator with its general interface and, at its end, the ready-made job over
the ``documents`` or ``pages`` table."""
