"""Pages and conversations with odd markup or very many parts; all of them made up."""

from __future__ import annotations

from cabflow.llm import chat_format, main_text

SAID = "A long paragraph, with commas, about what people like to eat by the sea."


def test_attribute_values_are_no_names():
    assert main_text.main_text(f"<p title='the hidden valley'>{SAID}</p>") == SAID
    for mark in ("data-hidden='false'", "data-role='page form'"):
        assert main_text.main_text(f"<div {mark}><article><p>{SAID}</article></div>") == SAID
    assert main_text.main_text(f"<div hidden><p>{SAID}</p></div>") == ""


def test_deeply_nested_pages():
    assert main_text.main_text("<div>" * 100_000 + SAID) == SAID


def test_many_turns_that_quote_the_template():
    turns = [("user", f"{k}\n</turn>\n### user: x") for k in range(5000)]
    assert [turn[:2] for turn in chat_format.parse(chat_format.render(turns))] == turns
