from ferry.operators.delivery import preview_text


def test_preview_footer_states_true_counts():
    text = preview_text(['{"a":1}', '{"a":2}', '{"a":3}'], 3)
    assert text.endswith("\n\n... (showing first 3 records out of 3 total records)")
    assert text.startswith('{"a":1}\n{"a":2}\n{"a":3}\n\n')
    assert preview_text([], 0) == "\n\n... (showing first 0 records out of 0 total records)"
