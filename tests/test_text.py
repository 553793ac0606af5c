"""URL hosts and subject markers on odd inputs; every value is made up for the tests."""

from campaignlens.functions import subject_marker_names, url_host


def test_url_host(spark):
    cases = [
        ("https://WWW.Example.ORG/a?b=1", "www.example.org"),
        ("http://example.org:8080/x", "example.org"),
        ("https://exämple.org/é", "exämple.org"),
        ("https://Example.org?q=1#frag", "example.org"),
        ("https://host#top", "host"),
        ("mailto:someone@example.org", None),
        ("ftp://files.example.org", "files.example.org"),
        ("a://b://c/d", "b"),
        ("https://", ""),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "link string")
    assert [r[0] for r in df.select(url_host("link")).collect()] == [h for _, h in cases]


def test_subject_markers(spark):
    cases = [
        ("Hi {{ contact.PRENOM }} at {{contact.VILLE | default : 'x'}}",
         ["contact.prenom", "contact.ville"]),
        ("{{ CONTACT.Ville }} and {{contact.ville}}", ["contact.ville"]),
        ("open {{ never closed", []),
        ("{{ a {{ b }}", ["a {{ b"]),
        ("{{}}", [""]),
        ("{{ contact.VİLLE }}", ["contact.vİlle"]),
        ("no markers", []),
    ]
    df = spark.createDataFrame([(s,) for s, _ in cases], "subject string")
    got = [r[0] for r in df.select(subject_marker_names("subject")).collect()]
    assert got == [m for _, m in cases]
