"""An in-process stand-in for the e-mail marketing API, for tests only.

Every contact, campaign, address and body it serves is made up.  Each request
is appended as one line to the file named by the ``fake_log`` option, so
tests can count requests made by executor processes.
"""

import json
import os


def _log(path, endpoint, params):
    if path:
        line = f"{endpoint} {json.dumps(params, sort_keys=True)}\n".encode()
        fd = os.open(path, os.O_WRONLY | os.O_APPEND | os.O_CREAT, 0o644)
        try:
            os.write(fd, line)
        finally:
            os.close(fd)


def _contact_ids(options):
    ids = list(range(1, int(options.get("fake_contacts", "3")) + 1))
    if options.get("fake_repeat"):
        # The listing is not a snapshot: one id shows up again on a later page.
        ids.insert(int(options["fake_repeat"]), ids[int(options["fake_repeat"]) - 1])
    return ids


def _campaigns(options):
    sent = int(options.get("fake_sent", "2"))
    drafts = int(options.get("fake_drafts", "0"))
    items = [{"id": i, "name": f"News {i}", "sentDate": "2022-02-15T09:00:00.000+01:00",
              "subject": f'Week {i} "{{{{ contact.VILLE }}}}"', "testSent": i % 2 == 0,
              "type": "classic", "status": "sent", "htmlContent": "<p>made up</p>"}
             for i in range(1, sent + 1)]
    items += [{"id": 1000 + i, "name": "Draft", "sentDate": None, "subject": "",
               "testSent": None, "type": "classic", "status": "draft"} for i in range(drafts)]
    return items


def make_transport(options):
    def get(endpoint, params):
        _log(options.get("fake_log"), endpoint, params)
        if endpoint == options.get("fake_fail"):
            raise RuntimeError(f"request failed: {endpoint}")
        limit, offset = int(params.get("limit", 0)), int(params.get("offset", 0))
        if endpoint == "contacts":
            ids = _contact_ids(options)
            page = [{"id": i, "email": f"user{i}@example.org"} for i in ids[offset:offset + limit]]
            return json.dumps({"contacts": page, "count": len(ids)})
        if endpoint == "emailCampaigns":
            items = [c for c in _campaigns(options)
                     if not params.get("status") or c["status"] == params["status"]]
            return json.dumps({"campaigns": items[offset:offset + limit], "count": len(items)})
        contact = int(endpoint.split("/")[1])
        if str(contact) == options.get("fake_fail"):
            raise RuntimeError(f"request failed: {endpoint}")
        if str(contact) == options.get("fake_silent"):
            return "{}"
        day = params["startDate"]
        return json.dumps({
            "delivered": [{"campaignId": 1, "eventTime": f"{day}T10:00:00Z"}],
            "opened": [{"campaignId": 1, "count": 2, "eventTime": f"{day}T11:00:00Z",
                        "ip": "192.0.2.9"}],
        })
    return get
