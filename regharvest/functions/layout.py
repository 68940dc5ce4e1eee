"""The register's page layout: class names and the selectors built from them.

The class strings are the register's own page class names; they must be
matched exactly as written for extraction to find the fields. Keeping them
here, as data, means a change of page layout is a change to this file only.
"""

from __future__ import annotations

from regharvest.functions.selectors import Sel, exact, has, tag

# Listing and search pages.
FIRST_ROW = "appRepeaterRowContent appRowOdd appRowFirst"
SEARCH_RESULT = "appItemSearchResult"
RESULTS_BOX = "appSearchResultsChildren"
RESULT_LABEL = "appReceiveFocus"
PAGER = "appPagerContainerHeader"
PAGER_PAGES = "appPages"
NEXT_ENABLED = "appNext appNextEnabled"

# General tab.
HEADER_BOX = "appSingleLineNonBlank brViewLocalCompany-companyContextBox-item3"
OVERSEAS_TABS = "brViewOverseasCompany-tabsBox"
PARENT_TAB_TITLE = "Parent Company"
SELECTED_TAB = "appTabSelected"
ENGLISH_NAME_LABEL = "appAttrLabelBox appCompanyName"
KHMER_NAME = "NameInKhmer"
# Markers of the scalar cells of the general tab, by record field.
GENERAL_MARKERS = {
    "company_name_in_khmer": "NameInKhmer",
    "original_entity_identifier": "OriginalVersionIdentifier",
    "company_status": "Attribute-Status",
    "incorporation_date": "brViewLocalCompany-tabsBox-detailsTab-details-hideAttributesBox-RegistrationDate",
    "re_registration_date": "ReregistrationDate",
    "tax_identification_number_tin": "brViewLocalCompany-tabsBox-detailsTab-details-tinBox-taxIdentificationNumber-TIN appAttribute",
    "tax_registration_date": "TINRegistrationDate",
    "annual_return_last_filed_on": "LatestAnnualFiling",
}
# Markers of the employee count cells, by record field.
EMPLOYEE_MARKERS = {
    "male": "TotalEmployeesMale",
    "female": "TotalEmployeesFemale",
    "number_of_cambodian_employees": "TotalCambodianEmployees",
    "number_of_foreign_employees": "TotalForeignEmployees",
}
ACTIVITIES_BOX = "categorizerBoxBusinessActivities"
ACTIVITY_ROW = "appRepeaterRowContent"
ATTR_VALUE = "appAttrValue"
PREVIOUS_NAMES_BOX = "previousEntityName"
PREVIOUS_NAME = "appAttrText"

# Parent tab: the seven required cells, then the optional jurisdiction details.
PARENT_MARKERS = {
    "full_name_of_parent_company": "Attribute-ParentCompanyName",
    "address_of_parent_company": "postalAddressRoot",
    "start_date": "StartDate",
    "commercial_registration_number_of_parent_company": "Attribute-ParentRegistrationNumber",
    "date_of_registration_of_parent_company": "Attribute-ParentRegistrationDate",
    "country_of_registration_of_parent_company": "appDc-country",
    "criminal_conduct_and_consent": "Attribute-ParentCompanyConsentYn",
}
PARENT_OPTIONAL_MARKERS = {
    "further_details_of_jurisdiction_of_parent_company": "Attribute-ParentJurisdictionDetails",
}

# Addresses tab.
CURRENT = "Current"
CURRENT_EXACT = "appCategory Current"
HISTORIC_EXACT = "appCategory Historic"
PHYSICAL_ADDRESS = "appPhysicalAddress"
PHYSICAL_BOX = "registeredOfficeAddressPhysicalBox"
POSTAL_ADDRESS = "appPostalAddress"
POSTAL_BOX = "editAddress-categorizerBox"
POSTAL_HISTORY_BOX = "postalAddresses"
POSTAL_HISTORY_ROWS = "appDialogRepeaterContent"
DIALOG_ROW = "appDialogRepeaterRowContent"
ADDRESS_CELL = "appAttribute address"
START_DATE = "StartDate"
END_DATE = "EndDate"
DATE_CELL = "Date"
EMAIL = "EntityEmailAddresses"
PHONE = "appPhoneNumber"

# Directors tab, by record field.
DIRECTOR_MARKERS = {
    "name_khmer": "individualNameKhmer",
    "name_english": "individualNameEnglish",
    "postal_registered_office_address": "postalAddressRoot",
    "telephone": "appPhoneNumber",
    "chairman_of_the_board_of_directors": "ChairmanYn",
}
CEASED = "Attribute-CeasedDate"

# Frequently used element tests.
SELECTED: Sel = exact(SELECTED_TAB)
HISTORIC: Sel = exact(HISTORIC_EXACT)
LABEL_SPAN: Sel = exact(RESULT_LABEL, tag="span")
RESULT_LINK: Sel = has(SEARCH_RESULT, tag="a")
LINK: Sel = tag("a")
SPAN: Sel = tag("span")
